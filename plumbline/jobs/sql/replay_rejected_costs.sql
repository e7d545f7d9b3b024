-- Rejected cost postings, judged again as of the end of the next quarter.
select cost_id, project_id, period, amount, verdict as old_reason,
    case when verdict != 'future_period' or period >= date_trunc('quarter', {as_of}) + interval 6 month then verdict
        when amount < 0 and not is_credit_memo then 'negative_amount_without_credit_memo' end as new_reason,
    new_reason is null as recovered
from judged_actual_costs
where verdict is not null
