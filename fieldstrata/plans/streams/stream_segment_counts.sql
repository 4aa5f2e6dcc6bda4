SELECT form_id, coalesce(segment, 'unassigned') AS segment, count(*) AS n_submissions,
       count(*) FILTER (status = 'dead_end') AS n_dead_end,
       count(*) FILTER (low_confidence) AS n_low_confidence
FROM routed_live GROUP BY ALL
