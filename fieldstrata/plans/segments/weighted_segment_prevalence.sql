WITH kept AS (
    FROM routed WHERE segment IS NOT NULL AND cluster_id IS NOT NULL AND isfinite(weight) AND weight > 0
),
shares AS (
    SELECT form_id, district, segment, count(*) AS n,
           sum(sum(weight)) OVER (PARTITION BY form_id, district) AS total, sum(weight) / total AS share
    FROM kept GROUP BY form_id, district, segment
),
residuals AS (
    SELECT s.*, cluster_id, sum(if(k.segment = s.segment, weight, 0) - share * weight) AS residual
    FROM shares s JOIN kept k ON k.form_id = s.form_id AND k.district IS NOT DISTINCT FROM s.district
    GROUP BY ALL
)
SELECT * EXCLUDE (error), if(error < 1e-9, 0, error) AS std_error
FROM (SELECT form_id, district, segment, n, count(*) AS n_clusters, share,
             sqrt(n_clusters / nullif(n_clusters - 1, 0) * sum(residual * residual)) / total AS error
      FROM residuals GROUP BY form_id, district, segment, n, share, total)
