-- Jobs, typed.
select {text project_id} as project_id, {text project_name} as project_name, {text business_unit} as business_unit,
    {text account_id} as account_id, {text pm_employee_id} as pm_employee_id, {date start_date} as start_date,
    {date planned_end_date} as planned_end_date, {money original_contract_value} as original_contract_value,
    {text status} as status, {text opportunity_id} as opportunity_id
from projects
