-- The portfolio's financial, sales and safety totals in one row.
select {as_of} as as_of_date, jobs.*, ahead.*, sales.*,
    {ratio weighted_open_amount; total_backlog} as backlog_coverage, safety.*
from (
    select count(*) as active_jobs, sum(revised_contract_value) as active_contract_value,
        {ratio sum(projected_profit); active_contract_value} as portfolio_projected_margin,
        {ratio sum(bid_margin_pct * original_contract_value); sum(original_contract_value)} as portfolio_bid_margin,
        sum(pending_co_revenue) as pending_co_revenue, sum(pending_co_cost_at_risk) as pending_co_cost_at_risk,
        sum(pending_co_count)::bigint as pending_co_count, {count margin_fade_pts > 0} as jobs_with_fade,
        sum(if(fade_rank < 4, share_of_fade, null)) as top3_share_of_fade,
        sum(nullif(greatest(over_under_billing, 0), 0)) as gross_overbilling,
        sum(nullif(least(over_under_billing, 0), 0)) as gross_underbilling,
        sum(over_under_billing) as net_over_under_billing, sum(retainage_held) as retainage_receivable
    from project_summary
    where status = 'Active'
) jobs
positional join (
    select sum(backlog_amount) as total_backlog, sum(if(backlog_source ^@ 'Active', backlog_amount, null)) as backlog_active,
        sum(if(backlog_source ^@ 'Awarded', backlog_amount, null)) as backlog_awarded
    from backlog
) ahead
positional join (
    select sum(weighted_open_amount) as weighted_open_amount, sum(open_amount) as open_amount,
        sum(columns('_count$'))::bigint, {ratio sum(won_count); sum(won_count + lost_count)} as win_rate
    from win_rate_by_unit
) sales
positional join (
    select sum(incidents_all)::bigint as incidents_all, sum(recordables_all)::bigint as recordables_all,
        {ratio 200000 * sum(recordables_all); sum(hours_all)} as trir_all,
        {ratio 200000 * sum(recordables_12m); sum(hours_12m)} as trir_12m
    from safety_by_unit
) safety
