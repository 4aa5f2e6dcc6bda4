-- One row per dataset version; the latest of a form has age 1.
SELECT *,
       CASE WHEN n_unreadable > 0 THEN 'unreadable'
            WHEN single_file_id IS NOT NULL THEN 'single'
            WHEN urban_file_id IS NOT NULL AND rural_file_id IS NOT NULL THEN 'stratified'
            ELSE 'incomplete' END AS layout,
       row_number() OVER (PARTITION BY form_id ORDER BY newest DESC) AS version_age
FROM (
    SELECT form_id, version_name, max((created_at, file_id)) AS newest, count(*) AS n_files,
           count(*) FILTER (tree IS NOT NULL AND model IS NULL) AS n_unreadable,
           max(file_id) FILTER (tree = 'single') AS single_file_id,
           max(file_id) FILTER (tree = 'urban') AS urban_file_id,
           max(file_id) FILTER (tree = 'rural') AS rural_file_id,
           bool_or(ends_with(file_name, '.parquet')) AS has_survey
    FROM model_files GROUP BY ALL
)
