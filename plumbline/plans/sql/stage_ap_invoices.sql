-- The accepted vendor invoices.
select * exclude (delivered, verdict) from judged_ap_invoices where verdict is null
