-- Purchasing per job.
select project_id, {sum0 ordered_amount; status != 'Cancelled'} as po_ordered_to_date,
    {sum0 received_amount} as po_received_value, {sum0 invoiced_amount} as po_invoiced_value,
    {sum0 ordered_amount; is_open} as open_order_value, {count is_open} as open_lines,
    count(days_overdue) as overdue_open_lines, {sum0 ordered_amount; is_overdue_open} as overdue_open_amount,
    {count is_open and is_long_lead} as long_lead_open_lines,
    {count days_late_delivered <= 0} / nullif({count status = 'Received'}, 0) as on_time_rate
from project_keys natural left join po_line_status
group by project_id
