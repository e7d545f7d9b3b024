-- The accepted order lines.
select * exclude (delivered, verdict) from judged_purchase_orders where verdict is null
