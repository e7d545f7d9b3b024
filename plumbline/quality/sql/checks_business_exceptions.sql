-- Orders, invoices and receivables that need chasing.
select check_id, 'info' as severity, {status found} as status, found as rows_affected
from (
    unpivot (
        select overdue_po_lines as "BIZ-001", received_not_invoiced_count as "BIZ-002",
            invoiced_not_received_count as "BIZ-003", price_exception_count as "BIZ-004",
            (select {count days_past_due > 90} from ar_open_items) as "BIZ-007"
        from operations_kpis
    ) on columns(*) into name check_id value found
)
