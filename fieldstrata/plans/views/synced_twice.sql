-- The first load after one incremental run.
WITH fetched AS (
    SELECT s.* FROM states s
    LEFT JOIN (SELECT form_id, max(updated_at)::DATE AS since FROM first_load GROUP BY ALL) USING (form_id)
    WHERE since IS NULL OR updated_at >= since
)
SELECT * FROM first_load ANTI JOIN fetched USING (form_id, id)
UNION ALL BY NAME
SELECT * EXCLUDE (received_at, is_deleted) FROM fetched WHERE NOT is_deleted
