-- Vendor invoices with their keys.
select invoice_id, project_key, vendor_key, po_line_id, invoice_no, invoice_date, due_date, amount, paid_date, status
from stage_ap_invoices natural left join project_keys left join dim_vendor on vendor_name = vendor_std
