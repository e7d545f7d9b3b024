-- The surrogate key of each job.
select project_key, project_id from dim_project
