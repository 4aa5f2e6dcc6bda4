WITH answers AS (
    FROM (FROM valid_rows WHERE NOT is_deleted
          QUALIFY row_number() OVER (PARTITION BY form_id, id, updated_at ORDER BY seq DESC) = 1)
    UNPIVOT INCLUDE NULLS (new_answer FOR variable IN (
        location, age, hh_size, children, spend, savings, clinic_km,
        livelihood, education, water_source, has_phone, assets, occupation))
)
SELECT form_id, id, updated_at, variable, created_by, lag(new_answer) OVER by_time AS old_answer, new_answer,
       CASE WHEN old_answer IS NULL THEN 'filled' WHEN new_answer IS NULL THEN 'cleared'
            ELSE 'changed' END AS change
FROM answers
WINDOW by_time AS (PARTITION BY form_id, id, variable ORDER BY updated_at)
QUALIFY row_number() OVER by_time > 1 AND old_answer IS DISTINCT FROM new_answer
