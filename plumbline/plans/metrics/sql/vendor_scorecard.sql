-- Volume, punctuality and price variance per vendor.
select vendor_name, {count status != 'Cancelled'} as po_lines,
    {sum0 ordered_amount; status != 'Cancelled'} as ordered_amount, {count status = 'Received'} as delivered_lines,
    {count days_late_delivered <= 0} / nullif(delivered_lines, 0) as on_time_rate,
    {rounded sum(days_late_delivered); count(days_late_delivered); 1} as avg_days_late,
    count(days_overdue) as overdue_open_lines, {sum0 ordered_amount; is_overdue_open} as overdue_open_amount,
    avg(price_variance_pct) as avg_price_variance_pct, sum(on_hold_amount) as on_hold_amount
from po_line_status
group by vendor_name
