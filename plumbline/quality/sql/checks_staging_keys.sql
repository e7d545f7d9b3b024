-- Repeated keys and broken links in staged rows.
select check_id, 'critical' as severity, {status found} as status, found::bigint as rows_affected, rows_checked
from (
    select 'STG-001' as check_id, {surplus cost_id} as found, count(*) as rows_checked from stage_actual_costs
    union all select 'STG-002', {surplus billing_id}, count(*) from stage_billings
    union all select 'STG-003', {surplus project_id; invoice_no}, count(*) from stage_billings
    union all select 'STG-004', {surplus change_order_id}, count(*) from stage_change_orders
    union all select 'STG-005', {surplus timecard_id}, count(*) from stage_timecards
    union all select 'STG-006', {surplus incident_id}, count(*) from stage_safety_incidents
    union all select 'STG-007', {surplus opportunity_id}, count(*) from stage_opportunities
    union all select 'STG-009', {surplus project_id}, count(*) from stage_projects
    union all select 'STG-010', {surplus employee_id}, count(*) from dim_employee
    union all select 'STG-011', {surplus project_id; cost_code}, count(*) from stage_budget_lines
    union all
    select 'STG-013', count(distinct (vendor_key, vendor_std)) - count(distinct vendor_key), count(*) from vendor_map
    union all select 'STG-020', {count project_key is null}, count(*) from stage_actual_costs natural left join project_keys
    union all
    select 'STG-021', {count cost_code_key is null}, count(*) from stage_actual_costs natural left join dim_cost_code
    union all select 'STG-022', {count project_key is null}, count(*) from stage_billings natural left join project_keys
    union all
    select 'STG-023', {count project_key is null}, count(*) from stage_change_orders natural left join project_keys
    union all
    select 'STG-024', {count project_key is null} + {count employee_key is null}, count(*)
    from stage_timecards natural left join project_keys left join dim_employee using (employee_id)
    union all
    select 'STG-025', {count project_key is null} + count(employee_id) - count(employee_key), count(*)
    from stage_safety_incidents natural left join project_keys left join dim_employee using (employee_id)
    union all
    select 'STG-027', {count project_key is null or cost_code is null}, count(*)
    from stage_budget_lines natural left join project_keys
    union all
    select 'STG-028', {count pm_employee_key is null} + count(opportunity_id) - count(is_staged), count(*)
    from dim_project natural left join (select distinct opportunity_id, true as is_staged from stage_opportunities)
)
