-- Percent complete against the plan at the last closed month.
select project_id, status, {ratio planned; revised_budget_cost} as planned_pct_complete, pct_complete,
    case when pct_complete is null then null
        when planned_pct_complete is null then {rounded 100 * (done - estimate); estimate; 1}
        else {rounded 100 * (done * revised_budget_cost - planned * estimate); estimate * revised_budget_cost; 1}
    end as schedule_variance_pts
from (
    select *, estimated_cost_at_completion as estimate, least(actual_cost_to_date, estimate) as done
    from project_cost_progress
)
natural left join (
    select project_id, arg_max(budget_cum, month_end)::decimal(38,2) as planned
    from project_cost_curve
    where month_end <= {as_of}
    group by all
)
