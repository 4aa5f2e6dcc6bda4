WITH deliveries AS (
    SELECT DISTINCT seq, form_id, received_at::DATE AS received_day, is_deleted, updated_at FROM valid_rows
),
marks AS (
    SELECT *, (SELECT max(updated_at) FROM deliveries e
               WHERE e.form_id = d.form_id AND e.received_day < d.received_day AND NOT is_deleted) AS mark
    FROM (SELECT DISTINCT form_id, received_day FROM deliveries) d
)
SELECT form_id, received_day, count(*) FILTER (NOT is_deleted) AS n_upserts,
       count(*) FILTER (is_deleted) AS n_deletes, mark AS high_water_mark,
       count(*) FILTER (updated_at::DATE < mark::DATE) AS n_behind,
       greatest(max(mark::DATE - updated_at::DATE), 0)::INTEGER AS max_days_behind
FROM deliveries JOIN marks USING (form_id, received_day) GROUP BY form_id, received_day, mark
