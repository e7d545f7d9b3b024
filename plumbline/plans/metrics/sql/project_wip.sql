-- Earned against billed revenue per budgeted job.
select project_id, status, revised_contract_value, pct_complete,
    pct_complete * revised_contract_value as earned_revenue, billed_to_date, retainage_held,
    billed_to_date - earned_revenue as over_under_billing,
    {ratio over_under_billing; revised_contract_value} as over_under_pct_of_contract,
    case when status != 'Active' then 'Closed'
        when 50 * abs(dividend) > divisor then if(dividend > 0, 'Over-billed', 'Under-billed')
        else 'Balanced' end as billing_position
from project_margin natural join billing_shares natural join (select project_id, pct_complete from project_cost_progress)
