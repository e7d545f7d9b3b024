-- Canonical vendors, numbered.
select distinct dense_rank() over (order by vendor_std) as vendor_key, vendor_std as vendor_name from vendor_map
