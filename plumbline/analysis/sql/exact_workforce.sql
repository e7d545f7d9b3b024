-- Hours and exact distinct workers per unit and month, per unit, and for the company.
select ['unit_month', 'unit', null, 'company'][grouping(business_unit, year_month) + 1] as level, business_unit,
    year_month, sum(regular_hours + overtime_hours) as hours, count(distinct employee_id) as workers
from (select *, left(week_ending::varchar, 7) as year_month from stage_timecards where week_ending is not null)
natural join stage_projects
group by rollup (business_unit, year_month)
having count(*) > 0
