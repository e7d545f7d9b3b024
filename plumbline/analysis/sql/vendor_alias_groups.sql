-- Vendors grouped by chains of invoices on one another's order lines.
with recursive links as (
    select distinct unnest([line.vendor_std, invoice.vendor_std]) as one, unnest([invoice.vendor_std, line.vendor_std]) as other
    from stage_purchase_orders line join stage_ap_invoices invoice using (po_line_id)
),
reachable(vendor_name, reached) as (
    select vendor_name, vendor_name from dim_vendor
    union select vendor_name, other from reachable join links on one = reached
)
select vendor_name, group_name, count(*) over firm as group_size, coalesce(sum(ordered) over firm, 0) as group_ordered_amount
from (select vendor_name, min(reached) as group_name from reachable group by all)
natural left join (select vendor_std as vendor_name, sum(ordered_amount) as ordered from stage_purchase_orders group by all)
window firm as (partition by group_name)
