-- Cost postings with their keys.
select project_key, cost_code_key, {day_key period} as date_key, cost_id, amount as actual_cost, vendor_std,
    source_system, is_credit_memo
from stage_actual_costs natural join project_keys natural join dim_cost_code
