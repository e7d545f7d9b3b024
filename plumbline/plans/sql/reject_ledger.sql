-- The rejected rows of all exports.
select source_table, source_key, verdict as reject_reason, raw_values::varchar as raw_row_json
from row_verdicts
where verdict is not null
