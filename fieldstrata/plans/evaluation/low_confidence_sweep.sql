SELECT form_id, tree, threshold, count(*) AS n_typed, count(*) FILTER (flagged) AS n_flagged,
       count(known_segment) FILTER (NOT flagged) AS n_checked,
       avg((segment = known_segment)::INTEGER) FILTER (NOT flagged) AS accuracy
FROM (SELECT *, 100 * top_count < threshold * n_train AS flagged
      FROM (SELECT *, unnest([0, 40, 50, 57, 60, 70, 80, 90, 100]) AS threshold FROM routed))
WHERE segment IS NOT NULL GROUP BY ALL
