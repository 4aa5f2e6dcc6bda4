WITH RECURSIVE runs AS (
    SELECT run_no::INTEGER AS run_no, if(run_no < 6, make_date(2024, run_no + 1, 1), 'infinity') AS run_at
    FROM range(1, 7) AS numbers(run_no)
),
served AS (
    SELECT run_no, form_id, id, updated_at, is_deleted FROM valid_rows JOIN runs ON received_at < run_at
    QUALIFY row_number() OVER (
        PARTITION BY run_no, form_id, id ORDER BY updated_at DESC, is_deleted DESC, seq DESC) = 1
),
-- Every submission after every run, with the time that the target holds for it, if any.
target AS (
    SELECT DISTINCT 0 AS run_no, form_id, id, NULL::TIMESTAMP AS cursor_at, NULL::BOOLEAN AS fetched_deleted,
           NULL::TIMESTAMP AS stored_at
    FROM cleaned_rows
    UNION ALL
    SELECT t.run_no + 1, t.form_id, t.id, mark,
           CASE WHEN mark IS NULL OR updated_at >= mark::DATE THEN is_deleted END AS fetched,
           CASE WHEN fetched THEN NULL WHEN NOT fetched THEN updated_at ELSE stored_at END
    FROM (SELECT *, max(stored_at) OVER (PARTITION BY form_id) AS mark FROM target WHERE run_no < 6) t
    LEFT JOIN served s ON (s.run_no, s.form_id, s.id) = (t.run_no + 1, t.form_id, t.id)
)
SELECT run_no, form_id, cursor_at, count(*) FILTER (NOT fetched_deleted) AS n_upserted,
       count(*) FILTER (fetched_deleted AND run_no > 1) AS n_deleted, count(stored_at) AS n_rows
FROM target WHERE run_no > 0 GROUP BY run_no, form_id, cursor_at
