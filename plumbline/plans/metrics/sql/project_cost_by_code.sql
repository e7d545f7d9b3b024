-- Budget lines of known jobs against the cost on their code.
select project_id, cost_code, original_budget, revised_budget, coalesce(posted, 0) as actual_cost, estimate_to_complete,
    actual_cost + estimate_to_complete as estimated_cost_at_completion,
    estimated_cost_at_completion - revised_budget as forecast_variance
from stage_budget_lines
natural join project_keys
natural left join (select project_id, cost_code, sum(amount) as posted from stage_actual_costs group by all)
where cost_code is not null
