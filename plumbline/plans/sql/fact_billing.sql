-- Billings with their keys and net amount.
select project_key, {day_key period_end} as date_key, billing_id, invoice_no, pay_app_no, gross_billed,
    retainage_held, gross_billed::decimal(38,2) - retainage_held as net_billed, status, submitted_date, due_date,
    paid_date
from stage_billings natural join project_keys
