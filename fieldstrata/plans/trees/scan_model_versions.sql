SELECT form_id, version_name, layout, single_file_id, urban_file_id, rural_file_id, n_files,
       version_age = 1 AS is_latest
FROM versions
