SELECT *, n / sum(n) OVER own AS share,
       share / (sum(n) OVER (PARTITION BY form_id, variable, answer)
                / sum(n) OVER (PARTITION BY form_id, variable)) AS lift,
       row_number() OVER (own ORDER BY n DESC, answer) = 1 AS is_mode
FROM (SELECT r.form_id, segment, v.variable, value_text AS answer, count(*) AS n
      FROM routed r JOIN survey_values v USING (respondent_id)
      WHERE segment IS NOT NULL AND value_text IS NOT NULL AND v.variable NOT IN ('assets', 'occupation')
      GROUP BY ALL)
WINDOW own AS (PARTITION BY form_id, segment, variable)
