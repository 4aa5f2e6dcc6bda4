WITH contradicting AS (
    SELECT seq
    FROM (UNPIVOT submissions ON COLUMNS('_([a-z]\d[a-z]\d|old)$') INTO NAME copy VALUE cell)
    GROUP BY seq, regexp_replace(copy, '_[^_]*$', '') HAVING count(DISTINCT cell) > 1
)
SELECT s.form_id, s.created_by, count(r.id) AS n_live, count(*) FILTER (is_deleted) AS n_deleted,
       count(*) FILTER (status = 'dead_end') AS n_dead_end,
       count(*) FILTER (status = 'missing_answer') AS n_missing_answer,
       count(*) FILTER (low_confidence) AS n_low_confidence,
       count(*) FILTER (r.seq IN (FROM contradicting)) AS n_contradicting,
       count(r.id) FILTER (r.latitude IS NULL OR r.longitude IS NULL) AS n_no_gps,
       count(DISTINCT r.created_at::DATE) AS n_days
FROM states s LEFT JOIN routed_live r ON r.form_id = s.form_id AND r.id = s.id
GROUP BY s.form_id, s.created_by
