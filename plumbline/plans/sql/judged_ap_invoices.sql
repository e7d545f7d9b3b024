-- Every raw vendor invoice, typed, with the reason for which it is rejected, if any.
select * replace (if(
    verdict is null and row_number() over (partition by verdict, vendor_std, invoice_no order by invoice_id, delivered) > 1,
    'duplicate_vendor_invoice', verdict) as verdict)
from (
    select *, case
        when (po_line_id in (select po_line_id from stage_purchase_orders)) is not true then 'orphan_po_fk'
        when amount is null or invoice_date is null then 'unparseable_value'
        when invoice_date > {as_of} then 'future_invoice_date' end as verdict
    from (
        select {text invoice_id} as invoice_id, {text invoice_no} as invoice_no, {text po_line_id} as po_line_id,
            {text project_id} as project_id, {code cost_code} as cost_code, vendor_std,
            {date invoice_date} as invoice_date, {date due_date} as due_date, {money amount} as amount,
            {date paid_date} as paid_date, {text status} as status, delivered
        from ap_invoices delivered left join vendor_map on raw_name = {text vendor_name}
    )
)
