-- The calendar.
select {day_key date} as date_key, date, year(date)::int as year, quarter(date)::int as quarter,
    month(date)::int as month, strftime(date, '%B') as month_name, left(date::varchar, 7) as year_month,
    date + ((13 - isodow(date)) % 7)::int as week_ending, day(date + 1) = 1 as is_month_end,
    date <= {as_of} as is_past_as_of
from (
    select unnest(range(
        least(min(start_date), date '2024-10-01'), greatest(max(planned_end_date), date '2028-12-31') + 1, interval 1 day
    ))::date as date
    from stage_projects
)
