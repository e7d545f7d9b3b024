-- Incident rates per business unit.
select business_unit, sum(hours_all) as hours_all, sum(incidents_all)::bigint as incidents_all,
    sum(recordables_all)::bigint as recordables_all, {ratio 200000 * sum(recordables_all); sum(hours_all)} as trir_all,
    sum(hours_12m) as hours_12m, sum(incidents_12m)::bigint as incidents_12m,
    sum(recordables_12m)::bigint as recordables_12m, {ratio 200000 * sum(recordables_12m); sum(hours_12m)} as trir_12m
from safety_by_project natural join stage_projects
group by business_unit
