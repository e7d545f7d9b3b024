-- Checks and violations by family and status, and whether the gate is open.
select check_id[:3] as family, status, count(*) as checks, sum(rows_affected)::bigint as rows_affected,
    bool_and(status != 'FAIL') over () as gate_open
from check_results
group by family, status
