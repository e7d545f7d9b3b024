-- The accepted cost postings.
select * exclude (delivered, verdict) from judged_actual_costs where verdict is null
