-- Margin fade per budgeted job, ranked among active ones.
select * exclude (lost, fading), {rounded 100 * lost; revised_contract_value; 2} as margin_fade_pts,
    lost::double as margin_fade_dollars,
    if(status = 'Active' and fading, lost / sum(lost) over (partition by status, fading), null) as share_of_fade,
    if(status = 'Active', rank() over (partition by status order by lost desc nulls last), null) as fade_rank
from (
    select project_id, dim_project.status, original_contract_value, approved_co_revenue,
        original_contract_value + approved_co_revenue as revised_contract_value, estimated_cost_at_completion,
        original_margin_pct as bid_margin_pct, revised_contract_value - estimated_cost_at_completion as projected_profit,
        {ratio projected_profit; revised_contract_value} as projected_margin_pct,
        original_margin_pct::decimal(24,4) * nullif(revised_contract_value, 0) - projected_profit::decimal(38,6) as lost,
        sign(lost) = sign(revised_contract_value) as fading
    from project_cost_progress join dim_project using (project_id) join change_order_exposure using (project_id)
)
