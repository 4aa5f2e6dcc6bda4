SELECT form_id, strata, coalesce(segment, 'unassigned') AS segment, count(*) AS n_respondents,
       count(*) FILTER (status = 'dead_end') AS n_dead_end,
       count(*) FILTER (low_confidence) AS n_low_confidence
FROM routed GROUP BY ALL
