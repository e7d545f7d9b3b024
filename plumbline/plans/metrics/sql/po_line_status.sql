-- Order lines against their receipts and invoices.
select po_line_id, project_id, vendor_std as vendor_name, cost_code, po_number, item_description, is_long_lead, status,
    ordered_amount, order_date, promised_date, ship_date, received_date,
    coalesce(receipts, 0) as receipt_count, coalesce(units, 0) as received_qty, coalesce(worth, 0) as received_amount,
    last_receipt_date, coalesce(invoices, 0) as invoice_count, coalesce(charged, 0) as invoiced_amount,
    coalesce(held, 0) as on_hold_amount,
    list_contains(['Ordered', 'Shipped', 'Partially Received'], status) as is_open,
    if(status = 'Received', received_date - promised_date, null) as days_late_delivered,
    is_open and promised_date < {as_of} as is_overdue_open,
    if(is_overdue_open, {as_of} - promised_date, null) as days_overdue,
    receipt_count > invoice_count and last_receipt_date + 30 < {as_of} as received_not_invoiced,
    invoices is not null and receipts is null and status != 'Cancelled' as invoiced_not_received,
    if(receipts = invoices and worth > 0, {ratio invoiced_amount - worth; worth}, null) as price_variance_pct
from stage_purchase_orders
natural left join (
    select po_line_id, count(*) as receipts, sum(received_qty) as units, sum(received_amount) as worth,
        max(receipt_date) as last_receipt_date
    from stage_po_receipts
    where receipt_date is not null
    group by all
)
natural left join (
    select po_line_id, count(*) as invoices, sum(amount) as charged, {sum0 amount; status = 'On Hold'} as held
    from stage_ap_invoices
    group by all
)
