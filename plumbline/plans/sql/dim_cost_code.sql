-- The chart, numbered.
select distinct dense_rank() over (order by cost_code) as cost_code_key, cost_code
from stage_budget_lines
where cost_code is not null
