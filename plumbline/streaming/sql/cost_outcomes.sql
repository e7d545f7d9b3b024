-- Cost postings by outcome and period.
select coalesce(verdict, 'accepted') as outcome, period, count(*) as postings, sum(amount) as amount
from judged_actual_costs
group by all
