-- Dated receipts.
select receipt_id, po_line_id, {day_key receipt_date} as receipt_date_key, received_qty, received_amount, condition
from stage_po_receipts
where receipt_date is not null
