SELECT DISTINCT t.form_id, t.version_name, variable FROM version_trees t JOIN nodes USING (file_id)
WHERE version_age = 1 AND has_survey AND variable IS NOT NULL
