-- The incidents in the 90 days from each day on which a job had one.
select project_id, window_start, window_start + 89 as window_end, count(*) as incidents,
    {count recordable_flag = 'Y'} as recordables
from (select distinct project_id, incident_date as window_start from fact_safety) natural join fact_safety
where incident_date - window_start between 0 and 89
group by project_id, window_start
