SELECT *, n / sum(n) OVER (PARTITION BY form_id, old_segment) AS share_of_old
FROM (
    SELECT o.form_id, coalesce(o.segment, 'unassigned') AS old_segment,
           coalesce(c.segment, 'unassigned') AS new_segment,
           o.model_version AS old_version, c.model_version AS new_version, count(*) AS n
    FROM (FROM routed_by_version WHERE version_age > 1
          QUALIFY version_age = min(version_age) OVER (PARTITION BY form_id)) o
    JOIN routed_by_version c ON c.respondent_id = o.respondent_id AND c.version_age = 1
    GROUP BY ALL
)
