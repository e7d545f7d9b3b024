-- Planned, actual and forecast cumulative cost per job and month.
select project_id, month_end, k as month_number, {rounded revised_budget_cost * at_k; at_n; 2} as budget_cum,
    if(k <= j, cost_cum, null) as actual_cum,
    case when k <= j then cost_cum when status = 'Completed' then actual_cost_to_date
        else {rounded actual_cost_to_date * (at_n - at_k) + estimated_cost_at_completion * (at_k - at_j); at_n - at_j; 2}
    end as forecast_cum,
    estimated_cost_at_completion as eac
from (
    select *, 3 * k * k * n - 2 * k * k * k as at_k, 3 * j * j * n - 2 * j * j * j as at_j, n * n * n as at_n
    from project_months
    where is_planned
)
natural join project_cost_progress
