-- What a refresh reports about itself.
select * exclude (flagged), checks_failed = 0 as published, (not published)::int as exit_code,
    if(published, flagged, null) as flagged_jobs
from (select {as_of} as as_of_date, sum(columns('_rows$'))::bigint from staging_audit)
positional join (select count(*) as summary_rows from project_summary)
positional join (select {sum0 amount} as total_cost from stage_actual_costs)
positional join (select {sum0 gross_billed} as total_billed from stage_billings)
positional join (select count(*) as checks_run, {count status = 'FAIL'} as checks_failed from check_results)
positional join (select count(*) as flagged from weekly_flagged_jobs)
