-- Every raw timecard, typed, with the reason for which it is rejected, if any.
select *, case
    when (employee_id in (select employee_id from dim_employee)) is not true then 'orphan_employee_fk'
    when (project_id in (select project_id from stage_projects)) is not true then 'orphan_project_fk'
    when regular_hours between 0 and 80 and overtime_hours between 0 and 40 then null
    else 'hours_out_of_range' end as verdict
from (
    select {text timecard_id} as timecard_id, {text employee_id} as employee_id, {text project_id} as project_id,
        {date week_ending} as week_ending, {number regular_hours; decimal(6,1)} as regular_hours,
        {number overtime_hours; decimal(6,1)} as overtime_hours, delivered
    from timecards delivered
)
