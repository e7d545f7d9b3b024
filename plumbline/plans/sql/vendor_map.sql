-- Each spelling of a vendor with the most frequent spelling of its match key.
select raw_name, {match_key raw_name} as vendor_key,
    first(raw_name) over (partition by {match_key raw_name} order by count(*) desc, raw_name) as vendor_std,
    count(*) as raw_occurrences
from (
    select {text vendor_name} as raw_name
    from (from actual_costs union all by name from purchase_orders union all by name from ap_invoices)
)
where raw_name is not null
group by raw_name
