-- Each budgeted job's planned months, or without a planned end those so far, with running cost and billings.
select project_id, is_planned, month_end, row_number() over so_far as k, count(*) over job as n,
    count(if(month_end <= {as_of}, 1, null)) over job as j,
    coalesce(sum(posted) over so_far, 0) as cost_cum, coalesce(sum(billed) over so_far, 0) as billed_cum
from (
    select project_id, planned_end_date is not null as is_planned, last_day(unnest(generate_series(
        date_trunc('month', start_date), last_day(coalesce(planned_end_date, {as_of})), interval 1 month
    ))) as month_end
    from stage_projects semi join stage_budget_lines using (project_id)
)
natural left join (select project_id, period as month_end, sum(amount) as posted from stage_actual_costs group by all)
natural left join (select project_id, period_end as month_end, sum(gross_billed) as billed from stage_billings group by all)
window job as (partition by project_id), so_far as (partition by project_id order by month_end)
