-- Order lines whose receipts and invoices disagree.
select case when received_not_invoiced then 'Received, not invoiced'
        when invoiced_not_received then 'Invoiced, not received'
        when price_variance_pct is not null and 20 * invoiced_amount > 21 * received_amount
            then 'Invoice above received value (>5%)' end as exception_type,
    po_line_id, project_id, vendor_name, item_description,
    if(received_not_invoiced, received_amount - least(invoiced_amount, received_amount), invoiced_amount - received_amount)
        as exception_amount,
    if(received_not_invoiced, {as_of} - last_receipt_date, null) as age_days
from po_line_status
where exception_type is not null
