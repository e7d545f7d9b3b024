-- The accepted timecards.
select * exclude (delivered, verdict) from judged_timecards where verdict is null
