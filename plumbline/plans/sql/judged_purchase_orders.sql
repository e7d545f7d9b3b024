-- Every raw order line, typed, with the reason for which it is rejected, if any.
select * replace (if(
    verdict is null and row_number() over (partition by verdict, po_line_id order by delivered) > 1,
    'duplicate_po_line', verdict) as verdict)
from (
    select *, case
        when (project_id in (select project_id from stage_projects)) is not true then 'orphan_project_fk'
        when coalesce(quantity, 0) <= 0 then 'invalid_quantity'
        when order_date is null or ordered_amount is null then 'unparseable_value'
        when received_date < order_date then 'received_before_order' end as verdict
    from (
        select {text po_line_id} as po_line_id, {text po_number} as po_number, {text commitment_id} as commitment_id,
            {text project_id} as project_id, {code cost_code} as cost_code, vendor_std, raw_name as vendor_raw,
            {text item_description} as item_description, {number quantity; decimal(18,2)} as quantity,
            {text uom} as uom, {money unit_price} as unit_price, {money ordered_amount} as ordered_amount,
            {date order_date} as order_date, {date promised_date} as promised_date, {date ship_date} as ship_date,
            {date received_date} as received_date, {text status} as status,
            {text is_long_lead} = 'Y' as is_long_lead, delivered
        from purchase_orders delivered left join vendor_map on raw_name = {text vendor_name}
    )
)
