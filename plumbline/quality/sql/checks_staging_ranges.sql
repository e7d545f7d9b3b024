-- Staged values out of range, unlisted, or in an impossible order.
select check_id, if(check_id = 'STG-042', 'warn', 'critical') as severity, {status sum(found)} as status,
    sum(found)::bigint as rows_affected
from (
    unpivot (
        select {count amount < 0 and not is_credit_memo} as "STG-040", {count period > {as_of}} as "STG-041",
            {count period < last_day(start_date)} as "STG-042"
        from stage_actual_costs join stage_projects using (project_id)
        union all by name
        select {count gross_billed < 0 or retainage_held not between 0 and gross_billed} as "STG-043" from stage_billings
        union all by name
        select {count abs(regular_hours - 40) > 40 or abs(overtime_hours - 20) > 20} as "STG-044" from stage_timecards
        union all by name
        select {count abs(probability - 0.5) > 0.5} + {count not is_open and probability != is_won::int} as "STG-045",
            {count business_unit not in ('Building', 'Heavy Civil', 'Manufacturing')} as "STG-046"
        from fact_opportunity
        union all by name
        select {count not (business_unit in ('Building', 'Heavy Civil', 'Manufacturing') and status in ('Active', 'Completed'))}
                as "STG-046",
            {count planned_end_date - start_date < 1} as "STG-049"
        from stage_projects
        union all by name
        select {count status not in ('Approved', 'Pending', 'Rejected')} as "STG-046",
            {count cycle_days < 0} + {count (status = 'Pending') = (cycle_days is not null)} as "STG-047"
        from fact_change_order
        union all by name
        select {count not (incident_type in ('Near Miss', 'First Aid', 'Recordable', 'Lost Time')
            and recordable_flag in ('Y', 'N'))} as "STG-046"
        from stage_safety_incidents
        union all by name
        select {count original_budget::decimal(38,2) + approved_co_budget - revised_budget not between -0.01 and 0.01}
            as "STG-048"
        from stage_budget_lines
        union all by name
        select {count unit_price < 0} as "STG-071", {count promised_date < order_date} as "STG-072"
        from stage_purchase_orders
    ) on columns(*) into name check_id value found
)
group by check_id
