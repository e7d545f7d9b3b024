-- Open deals and win rates by unit.
select business_unit, {count is_open} as open_count, {sum0 amount; is_open} as open_amount,
    {sum0 weighted_amount; is_open} as weighted_open_amount, {count is_won} as won_count, {count is_lost} as lost_count,
    {ratio won_count; won_count + lost_count} as win_rate,
    {ratio sum(if(is_won, amount, null)); sum(if(not is_open, amount, null))} as win_rate_by_value
from fact_opportunity
group by business_unit
