-- Budget lines, typed.
select {text project_id} as project_id, {code cost_code} as cost_code, {money original_budget} as original_budget,
    {money approved_co_budget} as approved_co_budget, {money revised_budget} as revised_budget,
    {money estimate_to_complete} as estimate_to_complete
from budget_lines
