-- What each spelling of a date, amount, code and vendor in the cost export becomes.
select *, count(*) as occurrences
from (
    select 'date' as kind, period as raw_value, ({date period})::varchar as parsed_value from actual_costs
    union all select 'money', amount, {money amount}::varchar from actual_costs
    union all select 'code', cost_code, {code cost_code} from actual_costs
    union all select 'vendor_key', vendor_name, {match_key vendor_name} from actual_costs
)
group by all
