-- Order lines with their keys.
select po_line_id, project_key, cost_code_key, vendor_key, po_number, commitment_id, item_description, uom, quantity,
    unit_price, ordered_amount, order_date, promised_date, ship_date, received_date, status, is_long_lead
from stage_purchase_orders
natural join project_keys
natural left join dim_cost_code
left join dim_vendor on vendor_name = vendor_std
