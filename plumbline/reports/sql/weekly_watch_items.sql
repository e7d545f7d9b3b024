-- Chronically late vendors and three-way-match totals.
select *, if(amount < 0, '-$', '$') || case
    when abs(amount) >= 1e6 then printf('%.1fM', {rounded abs(amount); 1000000; 1})
    when abs(amount) >= 1e3 then printf('%.0fK', {rounded abs(amount); 1000; 0})
    else printf('%.0f', {rounded abs(amount); 1; 0}) end as amount_label
from (
    select 'Supplier' as item_type, vendor_name as subject, delivered_lines as item_count, on_time_rate,
        overdue_open_lines, overdue_open_amount as amount
    from vendor_scorecard
    where vendor_name is not null and delivered_lines > 9 and on_time_rate < 0.5
    union all
    select 'Three-way match', exception_type, count(project_id), null, null, {sum0 exception_amount}
    from unnest(['Received, not invoiced', 'Invoiced, not received', 'Invoice above received value (>5%)'])
        kinds(exception_type)
    natural left join three_way_match_exceptions
    group by exception_type
)
