-- Pending and decided change orders per budgeted job.
select project_id, {count status = 'Pending'} as pending_co_count,
    {sum0 amount; status = 'Pending'} as pending_co_revenue,
    {sum0 estimated_cost; status = 'Pending'} as pending_co_cost_at_risk, max(age_days) as oldest_pending_age_days,
    {rounded sum(age_days); count(age_days); 0} as avg_pending_age_days,
    pending_co_revenue / nullif(min(original_contract_value) + {sum0 amount; status = 'Approved'}, 0)
        as pending_pct_of_contract,
    {count status = 'Approved'} as approved_co_count, {sum0 amount; status = 'Approved'} as approved_co_revenue,
    {count status = 'Rejected'} as rejected_co_count,
    {rounded sum(cycle_days); count(cycle_days); 1} as avg_approval_cycle_days
from (select project_id, original_contract_value from stage_projects semi join stage_budget_lines using (project_id))
left join fact_change_order using (project_id)
group by project_id
