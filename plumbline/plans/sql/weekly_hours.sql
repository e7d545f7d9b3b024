-- Hours, cards and workers per job and week.
select project_id, week_ending, sum(regular_hours) + sum(overtime_hours) as hours, count(*) as cards,
    count(distinct employee_id) as worker_count
from stage_timecards
where week_ending is not null
group by all
