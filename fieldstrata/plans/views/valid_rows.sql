SELECT form_id, id, * EXCLUDE (form_id, id, raw, date_de_creation, is_valid) FROM cleaned_rows WHERE is_valid
