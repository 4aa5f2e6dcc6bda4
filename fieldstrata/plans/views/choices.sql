SELECT * FROM config_choices WHERE sheet = 'main' AND variable IS NOT NULL AND choice IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY form_id, variable, choice)
