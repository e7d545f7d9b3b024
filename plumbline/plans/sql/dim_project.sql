-- Jobs, numbered by id, with their bid cost and margin.
select rank() over (order by project_id) as project_key, project_id, project_name, business_unit, account_id,
    (select employee_key from dim_employee where employee_id = pm_employee_id) as pm_employee_key,
    start_date, planned_end_date, status, original_contract_value, original_budget_cost,
    {rounded original_contract_value - original_budget_cost; original_contract_value; 4} as original_margin_pct,
    opportunity_id
from stage_projects
natural left join (select project_id, sum(original_budget) as original_budget_cost from stage_budget_lines group by all)
