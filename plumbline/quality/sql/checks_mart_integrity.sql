-- Repeated and unresolved keys, calendar gaps, stale costs and confidential columns in the mart.
select check_id, if(check_id = 'MRT-016', 'warn', 'critical') as severity, {status sum(found)} as status,
    sum(found)::bigint as rows_affected
from (
    unpivot (
        select {surplus date_key} as "MRT-001", (max(date) - min(date) >= count(*))::int as "MRT-005" from dim_date
        union all by name select {surplus employee_key} as "MRT-001" from dim_employee
        union all by name select {surplus cost_code_key} as "MRT-001" from dim_cost_code
        union all by name select {surplus vendor_key} as "MRT-001" from dim_vendor
        union all by name
        select {surplus project_key} as "MRT-001",
            {count (account_id || pm_employee_key || original_budget_cost || original_margin_pct) is null} as "MRT-004"
        from dim_project
        union all by name
        select {surplus cost_id} as "MRT-002", if(max(date_key) >= {day_key {as_of} - 35}, 0, 1) as "MRT-016" from fact_cost
        union all by name select {surplus billing_id} as "MRT-002" from fact_billing
        union all by name select {surplus change_order_id} as "MRT-002" from fact_change_order
        union all by name select {surplus opportunity_id} as "MRT-002" from fact_opportunity
        union all by name select {surplus incident_id} as "MRT-002" from fact_safety
        union all by name select {surplus project_key; date_key} as "MRT-002" from fact_hours
        union all by name select {surplus project_key; cost_code_key} as "MRT-002" from fact_budget
        union all by name
        select {count project_id is null or date is null} as "MRT-003"
        from (
            select project_key, date_key from fact_cost union all select project_key, date_key from fact_billing
            union all select project_key, date_key from fact_safety union all select project_key, date_key from fact_hours
        )
        natural left join project_keys natural left join dim_date
        union all by name
        select len(list_intersect(coalesce(json_keys(to_json(min(person))), []), ['hourly_rate', 'email'])) as "MRT-006"
        from dim_employee person
        union all by name
        select count(*) as "MRT-050"
        from (
            select count(*) as copies from fact_purchase_order group by po_line_id
            union all select count(*) from fact_receipt group by receipt_id
            union all select count(*) from fact_ap_invoice group by invoice_id
        )
        where copies > 1
        union all by name select count(*) as "MRT-051" from fact_receipt anti join fact_purchase_order using (po_line_id)
        union all by name select count(*) as "MRT-052" from fact_ap_invoice anti join fact_purchase_order using (po_line_id)
        union all by name select {count project_key + vendor_key + cost_code_key is null} as "MRT-054" from fact_purchase_order
    ) on columns(*) into name check_id value found
)
group by check_id
