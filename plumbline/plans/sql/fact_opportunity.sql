-- Deals with their job, calendar keys and state.
select opportunity_id, account_id, project_key,
    if(columns('(.*_date)$') between date '2024-10-01' and date '2028-12-31', {day_key columns('(.*_date)$')}, null)
        as "\1_key",
    opportunity_name, business_unit, stage, amount, probability,
    amount::decimal(38,2) * probability as weighted_amount, stage not in ('Won', 'Lost') as is_open,
    stage = 'Won' as is_won, stage = 'Lost' as is_lost, is_won and project_key is null as is_awarded_unstarted,
    owner, lead_source
from stage_opportunities
natural left join (select opportunity_id, min(project_key) as project_key from dim_project group by all)
