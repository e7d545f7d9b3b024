-- All per-job figures side by side.
select project_id, job.project_name, job.business_unit, job.status, full_name as project_manager, start_date,
    planned_end_date, job.original_contract_value, margin.approved_co_revenue, margin.revised_contract_value,
    original_budget_cost, revised_budget_cost, actual_cost_to_date, cost_to_complete,
    margin.estimated_cost_at_completion, progress.pct_complete, bid_margin_pct, projected_profit, projected_margin_pct,
    margin_fade_pts, margin_fade_dollars, share_of_fade, fade_rank, earned_revenue, billed_to_date, retainage_held,
    over_under_billing, over_under_pct_of_contract, billing_position, pending_co_count, pending_co_revenue,
    pending_co_cost_at_risk, oldest_pending_age_days, pending_pct_of_contract, approved_co_count, rejected_co_count,
    avg_approval_cycle_days, coalesce(backlog_amount, 0) as backlog_remaining, incidents_all, recordables_all, trir_12m,
    peak_incidents_in_window, peak_window_start, is_cluster as safety_cluster, po_ordered_to_date, open_order_value,
    open_lines as po_open_lines, overdue_open_lines as po_overdue_lines, overdue_open_amount as po_overdue_amount,
    long_lead_open_lines, on_time_rate as delivery_on_time_rate, ap_open, ap_overdue, ap_held, ar_open, ar_overdue,
    ar_over_90, planned_pct_complete, schedule_variance_pts
from stage_projects job
join project_cost_progress progress using (project_id)
join project_margin margin using (project_id)
join project_wip using (project_id)
join change_order_exposure using (project_id)
join safety_by_project using (project_id)
join project_procurement using (project_id)
join project_schedule_variance using (project_id)
join (
    select project_id, {sum0 amount_open} as ap_open, {sum0 amount_open; days_past_due > 0} as ap_overdue,
        {sum0 amount_open; is_held} as ap_held
    from project_keys natural left join ap_open_items
    group by all
) using (project_id)
join (
    select project_id, {sum0 amount_open} as ar_open, {sum0 amount_open; days_past_due > 0} as ar_overdue,
        {sum0 amount_open; days_past_due > 90} as ar_over_90
    from project_keys natural left join ar_open_items
    group by all
) using (project_id)
left join backlog on reference_id = project_id and backlog_source = 'Active project'
left join dim_employee on employee_id = pm_employee_id
