-- Every raw cost posting, typed, with the reason for which it is rejected, if any.
select *, case
    when {text delivered.cost_code} is null then 'missing_cost_code'
    when cost_code is null then 'invalid_cost_code_format'
    when period is null or amount is null then 'unparseable_period_or_amount'
    when (project_id in (select project_id from stage_projects)) is not true then 'orphan_project_fk'
    when (cost_code in (select cost_code from stage_budget_lines)) is not true then 'orphan_cost_code_fk'
    when period > {as_of} then 'future_period'
    when amount < 0 and not is_credit_memo then 'negative_amount_without_credit_memo' end as verdict
from (
    select {text cost_id} as cost_id, {text project_id} as project_id, {code cost_code} as cost_code,
        {date period} as period, {money amount} as amount, vendor_std, raw_name as vendor_raw,
        {text source_system} as source_system, {text description} as description,
        lower({text description}) like '%credit memo%' as is_credit_memo, delivered
    from actual_costs delivered left join vendor_map on raw_name = {text vendor_name}
)
