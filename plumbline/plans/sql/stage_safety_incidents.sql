-- The accepted incident reports.
select * exclude (delivered, verdict) from judged_safety_incidents where verdict is null
