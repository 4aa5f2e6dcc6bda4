-- The tree files that count in each usable version.
SELECT form_id, version_name, version_age, has_survey, tree, file_id
FROM versions JOIN model_files USING (form_id, version_name)
WHERE layout = 'single' AND file_id = single_file_id
   OR layout = 'stratified' AND file_id IN (urban_file_id, rural_file_id)
