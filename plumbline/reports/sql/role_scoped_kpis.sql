-- Headline figures per scope.
select role, scope_id, count(project_id) as project_count, sum(revised_contract_value) as active_contract_value,
    {ratio sum(projected_profit); active_contract_value} as projected_margin,
    {ratio sum(punctual); sum(delivered)} as on_time_rate,
    if(role = 'Finance', null, {ratio 200000 * sum(recordables_all); sum(hours_all)}) as trir_all,
    if(role = 'Project Manager', null, (
        select {sum0 weighted_open_amount} from win_rate_by_unit where role != 'Business Unit Lead' or business_unit = scope_id
    )) as weighted_open_amount
from (from project_scopes union all by name select unnest(['Executive', 'Finance']) as role, 'ALL' as scope_id)
natural left join (from project_margin where status = 'Active')
natural left join safety_by_project
natural left join (
    select project_id, {count days_late_delivered <= 0} as punctual, {count status = 'Received'} as delivered
    from po_line_status
    group by all
)
group by role, scope_id
