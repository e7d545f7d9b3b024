-- The kept row of each invoice, and how many valid rows it had.
select kept.project_id, kept.invoice_no, kept.billing_id, kept.period_end, kept.gross_billed, kept.retainage_held,
    kept.paid_date, count(*) as copies_seen
from stage_billings kept
join judged_billings copy on copy.project_id = kept.project_id and copy.invoice_no is not distinct from kept.invoice_no
where coalesce(verdict, 'duplicate_invoice') = 'duplicate_invoice'
group by all
