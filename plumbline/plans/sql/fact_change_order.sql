-- Change orders with their keys and durations.
select project_key, project_id, change_order_id, co_number, {day_key submitted_date} as submitted_date_key,
    {day_key decision_date} as decision_date_key, submitted_date, decision_date, status, amount, estimated_cost,
    reason, description, if(status = 'Pending', {as_of} - submitted_date, null) as age_days,
    decision_date - submitted_date as cycle_days
from stage_change_orders natural join project_keys
