-- Rows and dollars compared between the layers.
select check_id, 'critical' as severity, {status {count source != target}} as status,
    {count source != target} as rows_affected, sum(source) as source_total, sum(target) as target_total
from (
    select unnest(['STG-064', 'MRT-012']) as check_id, {sum0 amount} - {sum0 amount; verdict is not null} as source,
        unnest([(select {sum0 amount} from stage_actual_costs), (select {sum0 actual_cost} from fact_cost)]) as target
    from judged_actual_costs
    union all
    select 'STG-065', {sum0 gross_billed} - {sum0 gross_billed; verdict is not null},
        (select {sum0 gross_billed} from stage_billings)
    from judged_billings
    union all
    select unnest(case when table_name in ('projects', 'employees', 'budget_lines') then ['STG-063']
        when table_name = 'actual_costs' then ['STG-060', 'STG-062']
        when table_name = 'billings' then ['STG-061', 'STG-062'] else ['STG-062'] end),
        raw_rows - rejected_rows, staged_rows
    from staging_audit
    union all
    select 'MRT-010', staged_rows, row_count
    from (values
        ('actual_costs', 'fact_cost'), ('billings', 'fact_billing'), ('change_orders', 'fact_change_order'),
        ('opportunities', 'fact_opportunity'), ('safety_incidents', 'fact_safety'), ('budget_lines', 'fact_budget'),
        ('projects', 'dim_project')
    ) pairs(staged, mart)
    join staging_audit on staging_audit.table_name = staged
    join mart_audit on mart_audit.table_name = mart
    union all
    select check_id, staged, control_total
    from mart_audit natural join (
        select 'MRT-011' as check_id, 'fact_cost' as table_name, {sum0 amount} as staged from stage_actual_costs
        union all select 'MRT-013', 'fact_billing', {sum0 gross_billed} from stage_billings
        union all select 'MRT-014', 'fact_hours', {sum0 regular_hours + overtime_hours + 0.00} from stage_timecards
        union all select 'MRT-015', 'fact_budget', {sum0 revised_budget} from stage_budget_lines
    )
)
group by check_id
