-- Every raw change order, typed, with the reason for which it is rejected, if any.
select *, case
    when (project_id in (select project_id from stage_projects)) is not true then 'orphan_project_fk'
    when amount is null or submitted_date is null then 'unparseable_value' end as verdict
from (
    select {text change_order_id} as change_order_id, {text project_id} as project_id, {int co_number} as co_number,
        {text description} as description, {text reason} as reason, {date submitted_date} as submitted_date,
        {date decision_date} as decision_date, upper({text status}[1]) || lower({text status}[2:]) as status,
        {money amount} as amount, {money estimated_cost} as estimated_cost, delivered
    from change_orders delivered
)
