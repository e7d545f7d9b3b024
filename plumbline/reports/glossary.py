"""Descriptions of the mart, metrics and operations columns whose meaning cannot be inferred from their names."""

_GLOSSARY_TEXT = """
    business_unit: The division of the company that runs the job or pursues the deal.
    project_manager: The name of the person who manages the job.
    category: The broad class of the cost code or the piece of equipment.
    period: The accounting day that the costs were posted to.
    month_end: The last day of the month.
    month_number: Which month of the job's plan this is, from 1.
    description: The free text that the source system holds for the record.

    actual_cost_to_date: All cost posted to the job so far, in dollars.
    estimate_to_complete: The dollars that the manager still expects to spend on the cost code.
    cost_to_complete: The dollars that the manager still expects to spend on the job.
    estimated_cost_at_completion, eac: Cost so far plus the estimate to complete, in dollars.
    pct_complete: Cost so far as a fraction of the estimated cost at completion, at most 1.
    forecast_variance: Dollars by which the cost code is heading above its revised budget.
    revised_contract_value: The original contract plus approved change orders, in dollars.
    bid_margin, bid_margin_pct: The fraction of the original contract that the bid left as profit.
    projected_margin_pct: The fraction of the revised contract that will be left at the estimated cost.
    margin_fade_pts: Bid margin minus projected margin, in percentage points; positive is worse.
    margin_fade_dollars: The fade in margin applied to the revised contract.
    share_of_fade: The job's fraction of the fade dollars of all active jobs that are fading.
    fade_rank: The job's place among active jobs by fade dollars, 1 being the worst.
    earned_revenue: The revised contract times percent complete, in dollars.
    billed_to_date: All gross billing so far, in dollars.
    over_under_billing: Billed minus earned dollars; positive means that billing runs ahead of the work.
    billing_position: Over-billed, Under-billed or Balanced for an active job, else Closed.
    backlog_remaining: The dollars of an active job's contract that are not yet earned.
    backlog_source: Whether the work ahead is on a running job or on a won deal without a job.
    schedule_variance_pts: Percentage points by which progress is ahead of the planned curve.
    actual_cum: Dollars spent through the month; null until the month has ended.
    forecast_cum: Dollars spent, or expected to be spent, through the month.
    earned_cum: Dollars earned through the month, at today's estimated cost.
    co_number: The change order's number within its job.
    reason: Why the change was requested.

    active_jobs: The number of budgeted jobs that are running.
    portfolio_bid_margin: The margin at which the active jobs were bid, taken together.
    portfolio_projected_margin: The margin for which the active jobs are heading, taken together.
    jobs_with_fade: The number of active jobs whose margin is fading.
    top3_share_of_fade: The fraction of all fade that the jobs ranked 1 to 3 carry.
    gross_overbilling: Dollars billed ahead of the work, over the active jobs that are ahead.
    gross_underbilling: Dollars billed behind the work, as a negative sum over the active jobs that are behind.
    net_over_under_billing: Billed minus earned dollars over all active jobs.
    backlog_active: Unearned dollars of running jobs.
    backlog_awarded: Dollars of won deals that are not yet a job.
    total_backlog: Active plus awarded backlog, in dollars.
    backlog_coverage: Open deals weighted by their odds, as a multiple of the total backlog.
    jobs_late: The number of active jobs whose schedule status is Late.
    jobs_at_risk: The number of active jobs whose schedule status is At risk.

    stage: How far the deal has come: Lead, Qualified, Proposal, Negotiation, Won or Lost.
    stage_order: The place of the stage in the sales funnel, from 1.
    win_rate_by_value: Dollars won as a fraction of dollars won or lost.

    po_number: The purchase order that the line belongs to.
    item_description: What was ordered.
    vendor_type: The kind of firm, as the vendor master has it.
    received_not_invoiced: Whether a delivery has been waiting over 30 days for its invoice.
    invoiced_not_received: Whether a live line has been invoiced although nothing has arrived.
    exception_type: The way in which order, receipts and invoices disagree.
    price_exception_count: The number of lines invoiced over 5% above the value received.
    risk: How urgent a long-lead line is: overdue, due soon, or merely on order.
    long_lead_overdue: The number of open long-lead lines past their promised date.
    po_ordered_to_date: Dollars on order lines that are not cancelled.
    commitment_type: Whether the agreement is a subcontract or a purchase agreement.
    original_amount: The dollars first agreed with the vendor.
    approved_changes: Dollars added to the agreement since it was signed.
    committed_total: Dollars agreed with vendors, approved changes included.
    committed_subcontract: The committed dollars that are in subcontracts.
    committed_po: The committed dollars that are in purchase agreements.
    balance_to_bill: Committed dollars that the subcontractor has not billed yet.
    paid_to_date: All dollars paid on the agreement so far.
    is_overbilled: Whether the subcontractor has billed more than was agreed.
    oldest_unpaid_days_past_due: Days since the earliest unpaid pay application fell due.
    disputed_applications: The number of subcontractor pay applications in dispute.
    disputed_gross: The gross dollars of those pay applications.

    ledger: AP for what the company owes, AR for what it is owed.
    source: The kind of document behind the payable.
    invoice_no: The number that the issuer gave the invoice.
    pay_app_no: The pay application's number within its job.
    aging_bucket: The band of days past due; its leading digit gives the order.
    ap_open: Unpaid dollars owed to vendors.
    ap_overdue: The dollars owed to vendors that are past due.
    ap_over_90: The dollars owed to vendors that are over 90 days past due.
    ap_held: The dollars owed to vendors that are on hold or in dispute.
    ar_open: Unpaid dollars owed by owners, net of retainage.
    ar_overdue: The dollars owed by owners that are past due.
    ar_over_90: The dollars owed by owners that are over 90 days past due.

    incident_type: Near Miss, First Aid, Recordable or Lost Time.
    cause_category: The kind of hazard behind the incident.
    severity: How grave the incident was, from 1 to 4.
    incidents, incidents_all: The number of dated incidents of any type.
    incidents_12m: The number of incidents in the last 365 days.
    recordables_all: The number of incidents that count toward the recordable rate.
    recordables_12m: The number of recordable incidents in the last 365 days.
    trir_all: Recordable incidents per 200,000 hours worked.
    trir_12m: Recordable incidents per 200,000 hours worked, over the last 365 days.
    peak_incidents_in_window: The most incidents that any one cluster window holds.
    peak_window_start: The day on which the earliest such window begins.
    safety_cluster: Whether that window holds enough incidents to raise an alert.

    ownership: Whether the unit is owned or rented.
    daily_rate: What the unit costs per day, in dollars.
    unit_months: The number of monthly usage records.
    units_used: The number of different units that worked on the job.
    utilization, equipment_utilization: Days in use as a fraction of 22 working days per unit and month.
    uom: The unit in which the quantity is measured.
    preferred_vendor: The supplier that the item is normally bought from.
    avg_daily_usage: The quantity used on an average day.
    reorder_point: The stock at which the item should be ordered again.
    reorder_status: Whether stock is below the reorder point, low, or in order.
    shortfall_to_reorder_point: The quantity that stock lacks to reach the reorder point.
    stockout_risk: Whether stock will run out before a new order could arrive.
    items_below_reorder: The number of items that need reordering.
    items_stockout_risk: The number of items that risk running out.

    rfi_number: The number of the request for information within its job.
    subject: What the request is about.
    discipline: The design discipline that has to answer.
    ball_in_court: Who has to act next.
    rfis_total: The number of requests for information.
    rfis_open: The number of requests that await an answer.
    rfis_overdue: The number of open requests past their due date.
    open_with_cost_impact: The number of open requests that may change the cost.
    submittals_total: The number of submittals.
    submittals_pending: The number of submittals under review.
    submittals_late: The number of pending submittals past the day on which they were needed.
    resubmittals: The number of submittals that took more than one review.
    milestones_total: The number of the job's milestones.
    milestones_complete: The number of milestones that are complete.
    final_milestone: The milestone that is planned last.
    next_milestone: The earliest planned milestone that has not been reached.
    schedule_status: Late, At risk or On track, by the slip of the final milestone.
"""

_ENTRIES = (
    line.strip().split(": ", 1) for line in _GLOSSARY_TEXT.splitlines() if line.strip()
)
GLOSSARY = {
    name: description for names, description in _ENTRIES for name in names.split(", ")
}
