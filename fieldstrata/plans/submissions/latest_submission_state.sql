SELECT form_id, id, seq, is_deleted, n_deliveries, states.* EXCLUDE (form_id, id, seq, is_deleted, received_at)
FROM states
JOIN (SELECT form_id, id, count(DISTINCT seq) AS n_deliveries FROM valid_rows GROUP BY ALL) USING (form_id, id)
