-- Metrics out of range, or adrift from their sources.
select check_id, if(check_id = 'MET-009', 'warn', 'critical') as severity, {status max(found)} as status,
    max(found)::bigint as rows_affected
from (
    select 'MET-001' as check_id, {count coalesce(pct_complete, -1) < 0} as found from project_cost_progress
    union all select 'MET-009', {count status = 'Completed' and pct_complete < 0.9999} from project_cost_progress
    union all select 'MET-007', ({sum0 share_of_fade} not between 0.9999 and 1.0001)::int from project_margin
    union all
    select left(comparison, 7), (abs({sum0 term}) >= 0.01)::int
    from (
        select unnest(['MET-002', 'MET-024']) as comparison, count(*)::decimal(38,4) as term from project_summary
        union all select unnest(['MET-002', 'MET-024']), -count(*) from stage_projects
        union all select 'MET-003', total_backlog::decimal(38,4) from portfolio_kpis
        union all select 'MET-003', -sum(backlog_remaining)::decimal(38,4) from project_summary
        union all select 'MET-003', -amount from fact_opportunity where is_awarded_unstarted
        union all select 'MET-004', weighted_open_amount from portfolio_kpis
        union all select 'MET-004', -weighted_amount from fact_opportunity where is_open
        union all select 'MET-005', pending_co_revenue::decimal(38,4) from portfolio_kpis
        union all
        select 'MET-005', -amount from stage_change_orders change join stage_projects job using (project_id)
        where change.status = 'Pending' and job.status = 'Active'
        union all select 'MET-006', billed_to_date::decimal(38,4) from project_wip
        union all select 'MET-006', -gross_billed from stage_billings
        union all select 'MET-008 hours', hours_all::decimal(38,4) from safety_by_project
        union all select 'MET-008 hours', -hours::decimal(38,4) from fact_hours
        union all select 'MET-008 incidents', incidents_all from safety_by_project
        union all select 'MET-008 incidents', -count(*) from fact_safety
        union all select 'MET-020 lines', count(*) from po_line_status
        union all select 'MET-020 lines', -count(*) from fact_purchase_order
        union all select 'MET-020 value', ordered_amount from po_line_status where is_open
        union all
        select 'MET-020 value', -ordered_amount from fact_purchase_order
        where status in ('Ordered', 'Shipped', 'Partially Received')
        union all select 'MET-021 received', received_amount::decimal(38,4) from po_line_status
        union all select 'MET-021 received', -received_amount from fact_receipt
        union all select 'MET-021 invoiced', invoiced_amount::decimal(38,4) from po_line_status
        union all select 'MET-021 invoiced', -amount from fact_ap_invoice
        union all select 'MET-022 ' || ledger, amount_open::decimal(38,4) from aging_summary
        union all select 'MET-022 jobs', ap_open::decimal(38,4) from project_summary
        union all
        select 'MET-022 ' || unnest(['AP', 'AR', 'jobs']), -unnest([ap_open, ar_open, ap_open])::decimal(38,4)
        from operations_kpis
        union all select unnest(['MET-006', 'MET-021']), 0
    )
    group by comparison
)
group by check_id
