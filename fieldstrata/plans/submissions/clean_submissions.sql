SELECT seq, form_id, is_deleted, is_valid,
       * EXCLUDE (seq, form_id, is_deleted, is_valid, raw, received_at, date_de_creation)
FROM cleaned_rows
