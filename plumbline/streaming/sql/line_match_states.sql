-- What each order line with a receipt or an invoice is waiting for.
select po_line_id, receipt_count, received_amount, invoice_count, invoiced_amount,
    case sign(receipt_count - invoice_count) when 1 then 'Awaiting invoice' when -1 then 'Awaiting receipt'
        else if(received_amount > 0 and 20 * invoiced_amount > 21 * received_amount, 'Price exception', 'Matched')
    end as match_state
from po_line_status
where receipt_count + invoice_count > 0
