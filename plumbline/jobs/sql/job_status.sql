-- The per-job figures that depend most on the as-of date.
select project_id, {as_of} as as_of_date, actual_cost_to_date,
    (select {count verdict = 'future_period'} from judged_actual_costs cost where cost.project_id = job.project_id)
        as future_postings,
    pct_complete, ar_open, oldest_pending_age_days
from project_summary job
