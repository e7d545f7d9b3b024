-- Dated incidents with their keys.
select project_key, project_id, {day_key incident_date} as date_key, incident_date, employee_key, incident_id,
    incident_type, cause_category, severity, recordable_flag, days_away, description
from stage_safety_incidents natural join project_keys left join dim_employee using (employee_id)
where incident_date is not null
