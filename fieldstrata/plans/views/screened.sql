-- Each respondent's last screening, whether it admits them, and the location that it gives.
WITH settings AS (
    SELECT form_id,
           arg_max_null(setting_value, row_id) FILTER (setting = 'typing_group_relevant') AS rule,
           arg_max_null(setting_value, row_id) FILTER (setting = 'location_in_screening') AS place
    FROM config_settings GROUP BY ALL
),
joined AS (
    SELECT respondent_id, rule, screening_id, s.age, area, residence, consent,
           CASE place WHEN 'area' THEN area WHEN 'residence' THEN residence END AS given_place
    FROM respondents LEFT JOIN settings USING (form_id)
    LEFT JOIN (SELECT * FROM screenings
               QUALIFY screening_id = max(screening_id) OVER (PARTITION BY respondent_id)) s
        USING (respondent_id)
),
tests AS (
    SELECT respondent_id, string_split(test, ' ') AS terms,
           regexp_full_match(test, 'age (<|<=|>|>=|=|!=) -?\d+(\.\d+)?')
               OR regexp_full_match(test, '(area|residence|consent) !?= ''[\pL\pM\pN_-]+''') AS is_sound,
           CASE terms[1] WHEN 'age' THEN sign(age - try_cast(terms[3] AS DOUBLE))
                         WHEN 'area' THEN (area != trim(terms[3], ''''))::INTEGER
                         WHEN 'residence' THEN (residence != trim(terms[3], ''''))::INTEGER
                         ELSE (consent != trim(terms[3], ''''))::INTEGER END AS gap,
           CASE terms[2] WHEN '<' THEN gap < 0 WHEN '<=' THEN gap <= 0 WHEN '>' THEN gap > 0
                         WHEN '>=' THEN gap >= 0 WHEN '=' THEN gap = 0 ELSE gap != 0 END AS holds
    FROM (SELECT *, unnest(string_split(rule, ' and ')) AS test FROM joined)
)
SELECT respondent_id, screening_id, CASE WHEN trim(given_place, ' ') != '' THEN given_place END AS place,
       CASE WHEN coalesce(trim(rule, ' '), '') = '' THEN 'no_rule'
            WHEN NOT is_sound THEN 'bad_rule'
            WHEN screening_id IS NULL THEN 'not_screened'
            WHEN holds THEN 'passed' ELSE 'failed' END AS outcome
FROM joined
LEFT JOIN (SELECT respondent_id, bool_and(is_sound) AS is_sound, bool_and(holds IS TRUE) AS holds
           FROM tests GROUP BY ALL) USING (respondent_id)
