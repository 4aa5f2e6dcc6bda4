-- The labels that are not blank, of choices, of questions (as 'question') and of segments (as 'segment').
SELECT form_id, variable AS subject, code,
       CASE WHEN trim(label_en, ' ') != '' THEN label_en END AS english,
       CASE WHEN trim(label_fr, ' ') != '' THEN label_fr END AS french
FROM (
    SELECT form_id, variable, choice AS code, label_en, label_fr FROM choices
    UNION ALL
    SELECT form_id, 'question', variable, label_en, label_fr FROM questions
    UNION ALL
    SELECT form_id, 'segment', segment, label_en, label_fr FROM config_segments
    QUALIFY row_id = max(row_id) OVER (PARTITION BY form_id, segment)
)
