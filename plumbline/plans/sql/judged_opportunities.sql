-- Every raw deal, typed, with the reason for which it is rejected, if any.
select * exclude (written_stage), case
    when account_id is null then 'orphan_account_fk'
    when stage is null and written_stage is not null then 'invalid_stage'
    when amount + probability is null then 'unparseable_value' end as verdict
from (
    select {text opportunity_id} as opportunity_id, {text account_id} as account_id,
        {text opportunity_name} as opportunity_name, {text business_unit} as business_unit,
        case regexp_extract(lower(stage), '^ *(lead|qual|prop|neg|won|lost)', 1)
            when 'lead' then 'Lead' when 'qual' then 'Qualified' when 'prop' then 'Proposal'
            when 'neg' then 'Negotiation' when 'won' then 'Won' when 'lost' then 'Lost' end as stage,
        {money amount} as amount, {number probability; decimal(5,2)} as probability,
        {date created_date} as created_date, {date expected_close_date} as expected_close_date,
        {date closed_date} as closed_date, {text owner} as owner, {text lead_source} as lead_source,
        {text stage} as written_stage, delivered
    from opportunities delivered
)
