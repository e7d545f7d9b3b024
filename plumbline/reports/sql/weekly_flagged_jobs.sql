-- Flagged jobs by urgency.
select rank() over (order by max(severity) desc, sum(severity) desc, project_id) as urgency_rank, project_id,
    project_name, business_unit, project_manager, count(*) as flag_count, max(severity) as max_severity,
    sum(severity)::bigint as total_severity, string_agg(distinct area, ', ' order by area) as areas
from job_flag_figures natural join project_summary
group by project_id, project_name, business_unit, project_manager
