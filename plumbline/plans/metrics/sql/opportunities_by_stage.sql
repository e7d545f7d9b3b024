-- Deals by unit and stage.
select business_unit, stage,
    list_position(['Lead', 'Qualified', 'Proposal', 'Negotiation', 'Won', 'Lost'], stage) as stage_order,
    count(*) as opportunity_count, sum(amount) as total_amount, sum(weighted_amount) as weighted_amount
from fact_opportunity
group by all
