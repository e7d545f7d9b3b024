-- Incidents by job, cause and type.
select business_unit, project_id, cause_category, incident_type, count(*) as incidents
from fact_safety natural join stage_projects
group by all
