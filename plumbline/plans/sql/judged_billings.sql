-- Every raw billing, typed, with the reason for which it is rejected, if any.
select * replace (if(
    verdict is null and row_number() over (partition by verdict, project_id, invoice_no order by billing_id, delivered) > 1,
    'duplicate_invoice', verdict) as verdict)
from (
    select *, case
        when (project_id in (select project_id from stage_projects)) is not true then 'orphan_project_fk'
        when gross_billed is null or period_end is null then 'unparseable_value'
        when gross_billed < 0 and lower(status) != 'credit' then 'negative_amount_without_credit_memo' end as verdict
    from (
        select {text billing_id} as billing_id, {text project_id} as project_id, {int pay_app_no} as pay_app_no,
            {date period_end} as period_end, {text invoice_no} as invoice_no, {money gross_billed} as gross_billed,
            {money retainage_held} as retainage_held, {text status} as status,
            {date submitted_date} as submitted_date, {date due_date} as due_date, {date paid_date} as paid_date,
            delivered
        from billings delivered
    )
)
