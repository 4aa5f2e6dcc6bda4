WITH expected AS (
    SELECT form_id, regexp_extract(field_name, '^(.*)_[^_]*$', 1) AS variable FROM form_fields
    QUALIFY form_version = max(form_version) OVER (PARTITION BY form_id)
        AND (starts_with(field_type, 'select') OR field_type IN ('calculate', 'integer', 'text', 'decimal'))
),
cells AS (
    SELECT *, regexp_extract(name, '^(.*)_[^_]*$', 1) AS variable
    FROM (
        SELECT seq, form_id, unnest(json_keys(cells)) AS name, unnest(cells ->> '$.*') AS cell,
               generate_subscripts(json_keys(cells), 1) AS column_no
        FROM (SELECT DISTINCT seq, form_id, to_json(s) AS cells FROM submissions s)
    )
    WHERE column_no > 4 AND cell IS NOT NULL
)
SELECT seq, variable, form_id, arg_min(cell, column_no) AS answer, arg_min(name, column_no) AS source_column,
       count(*)::INTEGER AS n_filled, count(DISTINCT cell) > 1 AS disagrees
FROM cells SEMI JOIN expected USING (form_id, variable) WHERE variable != '' GROUP BY ALL
