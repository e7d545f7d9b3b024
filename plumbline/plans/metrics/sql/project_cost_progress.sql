-- Budget, cost and percent complete per budgeted job.
select project_id, project_name, business_unit, status, original_budget_cost, approved_co_budget, revised_budget_cost,
    coalesce(posted, 0) as actual_cost_to_date, cost_to_complete,
    actual_cost_to_date + cost_to_complete as estimated_cost_at_completion,
    if(estimated_cost_at_completion > 0, least({ratio actual_cost_to_date; estimated_cost_at_completion}, 1), null)
        as pct_complete
from stage_projects
natural join (
    select project_id, sum(original_budget) as original_budget_cost, sum(approved_co_budget) as approved_co_budget,
        sum(revised_budget) as revised_budget_cost, sum(estimate_to_complete) as cost_to_complete
    from stage_budget_lines
    group by all
)
natural left join (select project_id, sum(amount) as posted from stage_actual_costs group by all)
