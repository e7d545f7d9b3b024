-- Change orders with their durations.
select * exclude (project_key, submitted_date_key, decision_date_key) from fact_change_order
