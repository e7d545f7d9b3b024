-- The flags raised on active jobs, without their wording.
with active as (
    from project_summary natural join (select project_id, dividend, divisor from billing_shares) where status = 'Active'
)
select project_id, 'late_vendor' as rule, vendor_name, 'Procurement' as area, 1 as severity, avg_days_late as measure
from job_vendor_lateness
union all select project_id, 'margin', null, 'Margin', 3, margin_fade_pts from active where margin_fade_pts >= 2
union all
select project_id, 'change_orders', null, 'Change orders', 2, pending_pct_of_contract from active
where 10 * pending_co_revenue * sign(revised_contract_value) >= abs(nullif(revised_contract_value, 0))
    or oldest_pending_age_days > 90
union all
select project_id, 'billing', null, 'Billing', 2, over_under_pct_of_contract from active where 20 * abs(dividend) >= divisor
union all select project_id, 'safety', null, 'Safety', 3, peak_incidents_in_window from active where safety_cluster
union all select project_id, 'receivables', null, 'Receivables', 2, ar_overdue from active where ar_overdue >= 500000
union all
select project_id, 'overdue_orders', null, 'Procurement', 1, po_overdue_lines from active where po_overdue_lines > 1
