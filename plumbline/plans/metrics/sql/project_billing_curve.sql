-- Cumulative cost, billings and earned revenue per job and closed month.
select project_id, month_end, cost_cum, billed_cum,
    if(
        (estimated_cost_at_completion - cost_cum) * sign(estimated_cost_at_completion) > 0,
        {rounded cost_cum * revised_contract_value; estimated_cost_at_completion; 2},
        revised_contract_value
    ) as earned_cum
from project_months natural join project_margin
where k <= j
