-- Each scope's jobs, with the values that its role may see.
select role, scope_id, project_id, coalesce(posted, 0) as actual_cost,
    if(role = 'Finance', null, coalesce(reports, 0)) as incidents,
    if(role = 'Project Manager', null, opportunity_id) as opportunity_id,
    if(role in ('Executive', 'Finance'), terms, null) as longest_vendor_terms_days
from project_scopes
natural left join (select project_id, sum(amount) as posted from stage_actual_costs group by all)
natural left join (select project_id, count(*) as reports from fact_safety group by all)
natural left join (select project_id, max(due_date - invoice_date) as terms from stage_ap_invoices group by all)
