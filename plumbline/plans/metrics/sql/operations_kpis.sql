-- The portfolio's purchasing and cash totals in one row.
select {as_of} as as_of_date, *
from (
    select sum(if(is_open, ordered_amount, null)) as open_po_value, {count is_open} as open_po_lines,
        count(days_overdue) as overdue_po_lines, {sum0 ordered_amount; is_overdue_open} as overdue_po_amount,
        {count days_late_delivered <= 0} / nullif({count status = 'Received'}, 0) as on_time_delivery_rate,
        {count is_overdue_open and is_long_lead} as long_lead_overdue
    from po_line_status
)
positional join (
    select {count exception_type ^@ 'Received,'} as received_not_invoiced_count,
        {sum0 exception_amount; exception_type ^@ 'Received,'} as received_not_invoiced_amount,
        {count exception_type ^@ 'Invoiced,'} as invoiced_not_received_count,
        {sum0 exception_amount; exception_type ^@ 'Invoiced,'} as invoiced_not_received_amount,
        {count exception_type ^@ 'Invoice above'} as price_exception_count
    from three_way_match_exceptions
)
positional join (
    select sum(amount_open) as ap_open, {sum0 amount_open; days_past_due > 0} as ap_overdue,
        {sum0 amount_open; days_past_due > 90} as ap_over_90, {sum0 amount_open; is_held} as ap_held
    from ap_open_items
)
positional join (
    select sum(amount_open) as ar_open, {sum0 amount_open; days_past_due > 0} as ar_overdue,
        {sum0 amount_open; days_past_due > 90} as ar_over_90
    from ar_open_items
)
