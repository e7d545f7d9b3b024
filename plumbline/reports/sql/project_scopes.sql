-- Each job once for every role that has a scope for it.
select *
from (
    select unnest(['Executive', 'Finance', 'Business Unit Lead', 'Project Manager']) as role,
        unnest(['ALL', 'ALL', business_unit, pm_employee_id]) as scope_id, project_id, opportunity_id
    from stage_projects
)
where scope_id is not null
