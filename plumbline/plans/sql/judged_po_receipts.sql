-- Every raw receipt, typed, with the reason for which it is rejected, if any.
select * replace (if(
    verdict is null and row_number() over (partition by verdict, receipt_id order by delivered) > 1,
    'duplicate_receipt', verdict) as verdict)
from (
    select *, case
        when (po_line_id in (select po_line_id from stage_purchase_orders)) is not true then 'orphan_po_fk'
        when coalesce(received_qty, 0) <= 0 then 'invalid_quantity' end as verdict
    from (
        select {text receipt_id} as receipt_id, {text po_line_id} as po_line_id, {date receipt_date} as receipt_date,
            {number received_qty; decimal(18,2)} as received_qty, {money received_amount} as received_amount,
            {text condition} as condition, delivered
        from po_receipts delivered
    )
)
