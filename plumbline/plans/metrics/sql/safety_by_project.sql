-- Incident rates and the densest window per job.
select project_id, hours_all, incidents_all, recordables_all, {ratio 200000 * recordables_all; hours_all} as trir_all,
    hours_12m, incidents_12m, recordables_12m, {ratio 200000 * recordables_12m; hours_12m} as trir_12m,
    incidents as peak_incidents_in_window, window_start as peak_window_start, coalesce(incidents >= 5, false) as is_cluster
from (
    select project_id, {sum0 hours} as hours_all, {sum0 hours; {as_of} - week_ending < 365} as hours_12m
    from project_keys natural left join weekly_hours
    group by all
)
natural join (
    select project_id, count(incident_date) as incidents_all, {count recordable_flag = 'Y'} as recordables_all,
        {count {as_of} - incident_date < 365} as incidents_12m,
        {count {as_of} - incident_date < 365 and recordable_flag = 'Y'} as recordables_12m
    from project_keys natural left join fact_safety
    group by all
)
natural left join (select distinct on (project_id) * from incident_windows order by incidents desc, window_start)
