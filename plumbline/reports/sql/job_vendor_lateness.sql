-- Vendors that are late on an active job without being chronically late.
select project_id, vendor_name, count(*) as received_lines, avg(days_late_delivered) as avg_days_late
from po_line_status
semi join (from stage_projects where status = 'Active') using (project_id)
semi join (from vendor_scorecard where delivered_lines < 10 or on_time_rate >= 0.5) using (vendor_name)
where status = 'Received'
group by all
having received_lines > 3 and avg_days_late >= 15
