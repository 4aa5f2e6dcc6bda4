-- The live submissions at the time of the first sync.
SELECT * EXCLUDE (received_at, is_deleted) FROM valid_rows
WHERE received_at < TIMESTAMP '2024-05-01 12:00:00'
QUALIFY row_number() OVER (PARTITION BY form_id, id ORDER BY updated_at DESC, is_deleted DESC, seq DESC) = 1
    AND NOT is_deleted
