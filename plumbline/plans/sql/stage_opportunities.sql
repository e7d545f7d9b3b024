-- The accepted deals.
select * exclude (delivered, verdict) from judged_opportunities where verdict is null
