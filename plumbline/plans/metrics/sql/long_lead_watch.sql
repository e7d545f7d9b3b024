-- Open long-lead lines by urgency.
select po_line_id, project_id, po_number, vendor_name, item_description, ordered_amount, status, order_date,
    promised_date, ship_date, days_overdue,
    if(promised_date - {as_of} <= 30, if(days_overdue > 0, 'Overdue', 'Due within 30 days'), 'On order') as risk
from po_line_status
where is_open and is_long_lead
