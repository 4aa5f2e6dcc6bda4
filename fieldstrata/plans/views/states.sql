-- The current row of each submission.
SELECT * FROM valid_rows
QUALIFY row_number() OVER (PARTITION BY form_id, id ORDER BY updated_at DESC, is_deleted DESC, seq DESC) = 1
