-- Rejected rows by export and reason, largest first.
select (rank() over (order by count(*) desc, source_table, reject_reason))::int as position,
    source_table, reject_reason, count(*) as rejected_rows
from reject_ledger
group by source_table, reject_reason
