-- Open items by ledger and age.
select ledger, aging_bucket, count(*) as items, sum(amount_open) as amount_open
from (select 'AP' as ledger, * from ap_open_items union all by name select 'AR' as ledger, * from ar_open_items)
group by all
