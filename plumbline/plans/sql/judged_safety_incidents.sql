-- Every raw incident report, typed, with the reason for which it is rejected, if any.
select *, case
    when (project_id in (select project_id from stage_projects)) is not true then 'orphan_project_fk'
    when employee_id is not null and employee_id not in (select employee_id from dim_employee) then 'orphan_employee_fk'
    when incident_date > {as_of} then 'future_incident_date' end as verdict
from (
    select {text incident_id} as incident_id, {text project_id} as project_id, {date incident_date} as incident_date,
        {text incident_type} as incident_type, {text cause_category} as cause_category,
        {text employee_id} as employee_id, upper({text recordable_flag}) as recordable_flag,
        {int days_away} as days_away, {int severity} as severity, {text description} as description, delivered
    from safety_incidents delivered
)
