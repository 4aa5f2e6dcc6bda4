SELECT form_id, updated_at::DATE AS day, count(*) FILTER (NOT is_deleted) AS n_saves,
       count(*) FILTER (is_deleted) AS n_deletions, count(DISTINCT id) AS n_submissions,
       count(*) FILTER (first_seen > updated_at + INTERVAL 24 HOURS) AS n_late
FROM (SELECT form_id, id, updated_at, is_deleted, min(received_at) AS first_seen FROM valid_rows GROUP BY ALL)
GROUP BY form_id, day
