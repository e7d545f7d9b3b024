-- The accepted change orders.
select * exclude (delivered, verdict) from judged_change_orders where verdict is null
