-- The accepted receipts.
select * exclude (delivered, verdict) from judged_po_receipts where verdict is null
