-- Budget lines with their keys.
select project_key, cost_code_key, original_budget, approved_co_budget, revised_budget, estimate_to_complete
from stage_budget_lines natural join project_keys natural join dim_cost_code
