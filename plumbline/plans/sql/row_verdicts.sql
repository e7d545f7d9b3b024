-- Every raw row of the screened exports with its id, verdict and values.
select 'opportunities' as source_table, opportunity_id as source_key, verdict, to_json(delivered) as raw_values
from judged_opportunities
union all select 'change_orders', change_order_id, verdict, to_json(delivered) from judged_change_orders
union all select 'actual_costs', cost_id, verdict, to_json(delivered) from judged_actual_costs
union all select 'billings', billing_id, verdict, to_json(delivered) from judged_billings
union all select 'purchase_orders', po_line_id, verdict, to_json(delivered) from judged_purchase_orders
union all select 'po_receipts', receipt_id, verdict, to_json(delivered) from judged_po_receipts
union all select 'ap_invoices', invoice_id, verdict, to_json(delivered) from judged_ap_invoices
union all select 'safety_incidents', incident_id, verdict, to_json(delivered) from judged_safety_incidents
union all select 'timecards', timecard_id, verdict, to_json(delivered) from judged_timecards
