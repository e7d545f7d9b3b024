-- Over- or under-billing as a share of the contract, as a fraction whose divisor is positive.
select project_id, billed_to_date, retainage_held,
    if(pct_complete is not null, abs(nullif(revised_contract_value, 0)) * estimated_cost_at_completion, null) as divisor,
    sign(revised_contract_value) * (
        billed_to_date * estimated_cost_at_completion
        - least(actual_cost_to_date, estimated_cost_at_completion) * revised_contract_value
    ) as dividend
from project_cost_progress
natural join (select project_id, revised_contract_value from project_margin)
natural join (
    select project_id, {sum0 gross_billed} as billed_to_date, {sum0 retainage_held} as retainage_held
    from project_keys natural left join stage_billings
    group by all
)
