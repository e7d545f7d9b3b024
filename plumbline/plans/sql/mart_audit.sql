-- Rows and control total of each mart table.
select 'fact_cost' as table_name, count(*) as row_count, {sum0 actual_cost} as control_total from fact_cost
union all select 'fact_budget', count(*), {sum0 revised_budget} from fact_budget
union all select 'fact_billing', count(*), {sum0 gross_billed} from fact_billing
union all select 'fact_change_order', count(*), {sum0 amount} from fact_change_order
union all select 'fact_opportunity', count(*), {sum0 amount} from fact_opportunity
union all select 'fact_safety', count(*), {sum0 days_away::decimal(18,2)} from fact_safety
union all select 'fact_hours', count(*), {sum0 hours::decimal(38,2)} from fact_hours
union all select 'fact_purchase_order', count(*), {sum0 ordered_amount} from fact_purchase_order
union all select 'fact_receipt', count(*), {sum0 received_amount} from fact_receipt
union all select 'fact_ap_invoice', count(*), {sum0 amount} from fact_ap_invoice
union all select 'dim_date', count(*), null from dim_date
union all select 'dim_employee', count(*), null from dim_employee
union all select 'dim_project', count(*), null from dim_project
union all select 'dim_cost_code', count(*), null from dim_cost_code
union all select 'dim_vendor', count(*), null from dim_vendor
