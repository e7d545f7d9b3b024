-- Empty exports, and source problems in the raw rows.
select check_id, if(check_id = 'RAW-001', 'critical', 'info') as severity, {status sum(found)} as status,
    sum(found)::bigint as rows_affected
from (
    unpivot (
        select {count raw_rows = 0} as "RAW-001" from staging_audit
        union all by name
        select {count coalesce(trim(cost_code, ' '), '') = ''} as "RAW-002",
            {count trim(cost_code, ' ') != '' and not regexp_full_match(cost_code, '\d\d-\d\d\d')} as "RAW-003",
            {count regexp_matches(amount, '^\$|,')} as "RAW-004",
            {count not regexp_full_match(period, '\d\d\d\d-\d\d-\d\d')} as "RAW-005",
            {count {money amount} < 0} as "RAW-008", {count {date period} > {as_of}} as "RAW-010"
        from actual_costs
        union all by name
        select {count not regexp_full_match(period_end, '\d\d\d\d-\d\d-\d\d')} as "RAW-005",
            {surplus project_id; invoice_no} as "RAW-007", {count {money gross_billed} < 0} as "RAW-008"
        from billings
        union all by name select {sum0 raw_occurrences; raw_name != vendor_std} as "RAW-006" from vendor_map
        union all by name
        select count(*) as "RAW-009"
        from (from actual_costs union all by name from change_orders union all by name from safety_incidents) child
        anti join stage_projects parent on parent.project_id = {text child.project_id}
        union all by name
        select {count verdict = 'orphan_employee_fk'} as "RAW-009",
            {count {number delivered.regular_hours; double} not between 0 and 80} as "RAW-011"
        from judged_timecards
        union all by name
        select {count delivered.stage != coalesce(stage, delivered.stage || '?')} as "RAW-012" from judged_opportunities
    ) on columns(*) into name check_id value found
)
group by check_id
