-- Hours and workers per job key and week.
select project_key, {day_key week_ending} as date_key, hours, worker_count from weekly_hours natural join project_keys
