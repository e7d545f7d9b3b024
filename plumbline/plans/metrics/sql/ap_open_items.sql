-- Unpaid vendor invoices by age.
select invoice_id as reference_id, invoice_no, project_id, vendor_std as vendor_name, invoice_date, due_date,
    amount as amount_open, status, status = 'On Hold' as is_held, {as_of} - due_date as days_past_due,
    {aging days_past_due} as aging_bucket
from stage_ap_invoices
where paid_date is null
