-- Staged rows that lack a required field.
select check_id, 'critical' as severity, {status count(*) - count(joined)} as status,
    count(*) - count(joined) as rows_affected, {count is_row} as rows_checked
from (
    select 'STG-030' as check_id, project_id || cost_code || period || amount as joined, true as is_row
    from stage_actual_costs
    union all select 'STG-031', project_id || invoice_no || period_end || gross_billed, true from stage_billings
    union all
    select 'STG-032', project_name || business_unit || start_date || planned_end_date || original_contract_value || status,
        true
    from stage_projects
    union all select 'STG-033', '' || original_budget || revised_budget || estimate_to_complete, true from stage_budget_lines
    union all select 'STG-034', status || amount || submitted_date, true from stage_change_orders
    union all select 'STG-035', stage || amount || probability || business_unit, true from stage_opportunities
    union all select 'STG-036', incident_type || incident_date || recordable_flag, true from stage_safety_incidents
    union all select 'STG-036', '' || week_ending || regular_hours, true from stage_timecards
    union all select 'STG-066', reject_reason || source_key || raw_row_json, true from reject_ledger
    union all select 'STG-0' || unnest([30, 31, 32, 33, 34, 35, 36, 66]), '', false
)
group by check_id
