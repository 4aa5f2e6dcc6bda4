SELECT form_id, id, (row_number() OVER by_time)::INTEGER AS revision_no, updated_at AS valid_from,
       lead(updated_at) OVER by_time AS valid_to, seq, is_deleted, created_by,
       valid_to IS NULL AND NOT is_deleted AS is_current
FROM (FROM valid_rows
      QUALIFY row_number() OVER (PARTITION BY form_id, id, updated_at ORDER BY is_deleted DESC, seq DESC) = 1)
WINDOW by_time AS (PARTITION BY form_id, id ORDER BY updated_at)
