-- Unearned revenue of active jobs, and won deals without a job.
select 'Active project' as backlog_source, project_id as reference_id, project_name as reference_name, business_unit,
    greatest(revised_contract_value * (1 - pct_complete), 0) as backlog_amount
from project_cost_progress natural join (select project_id, revised_contract_value from project_margin)
where status = 'Active'
union all
select 'Awarded, not started', opportunity_id, opportunity_name, business_unit, amount
from fact_opportunity
where is_awarded_unstarted
