-- Unpaid billings by age.
select project_id, account_id, billing_id, invoice_no, pay_app_no, submitted_date, due_date, net_billed as amount_open,
    retainage_held, fact_billing.status, {as_of} - due_date as days_past_due, {aging days_past_due} as aging_bucket
from fact_billing join dim_project using (project_key)
where paid_date is null and submitted_date <= {as_of}
