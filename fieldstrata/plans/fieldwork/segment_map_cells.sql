SELECT *, n / sum(n) OVER cell AS share, row_number() OVER (cell ORDER BY n DESC, segment) = 1 AS is_largest
FROM (
    SELECT form_id, floor(4 * latitude)::INTEGER AS cell_y, floor(4 * longitude)::INTEGER AS cell_x, segment,
           count(*) AS n
    FROM routed_live
    WHERE segment IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
      AND NOT (latitude = 0 AND longitude = 0)
    GROUP BY ALL
)
WINDOW cell AS (PARTITION BY form_id, cell_y, cell_x)
