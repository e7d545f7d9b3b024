-- Open items by scope, ledger and age. The company's two roles also see the items of unknown jobs.
select role, scope_id, ledger, aging_bucket, count(*) as items, sum(amount_open) as amount_open
from (select 'AP' as ledger, * from ap_open_items union all by name select 'AR' as ledger, * from ar_open_items)
join project_scopes using (project_id)
where role not in ('Executive', 'Finance')
group by all
union all
select unnest(['Executive', 'Finance']), 'ALL', * from aging_summary
