-- Dated incidents without employee and narrative.
select * exclude (project_key, date_key, employee_key, description) from fact_safety
