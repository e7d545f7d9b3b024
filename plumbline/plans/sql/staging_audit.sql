-- Raw, staged and rejected rows per export.
select table_name, count(source_table) as raw_rows, raw_rows - count(verdict) as staged_rows,
    count(verdict) as rejected_rows
from unnest([
    'projects', 'employees', 'opportunities', 'budget_lines', 'change_orders', 'actual_costs', 'billings',
    'purchase_orders', 'po_receipts', 'ap_invoices', 'safety_incidents', 'timecards'
]) exports(table_name)
left join (
    select source_table, verdict from row_verdicts
    union all select 'projects', null from projects
    union all select 'employees', null from employees
    union all select 'budget_lines', null from budget_lines
) on source_table = table_name
group by table_name
