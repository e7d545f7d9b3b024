-- The accepted billings.
select * exclude (delivered, verdict) from judged_billings where verdict is null
