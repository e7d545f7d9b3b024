-- Employees, numbered by id.
select rank() over (order by {text employee_id}) as employee_key, {text employee_id} as employee_id,
    {text full_name} as full_name, {text role} as role, {text business_unit} as business_unit,
    {int is_field} = 1 as is_field, {date hire_date} as hire_date
from employees
