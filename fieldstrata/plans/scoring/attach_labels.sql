WITH by_form AS (
    SELECT form_id, map(list(subject || '=' || code), list(coalesce(french, english))) AS texts
    FROM code_labels WHERE code IS NOT NULL GROUP BY ALL
)
SELECT respondent_id, form_id,
       coalesce(texts['livelihood=' || livelihood], livelihood) AS livelihood_label,
       coalesce(texts['education=' || education], education) AS education_label,
       coalesce(texts['water_source=' || water_source], water_source) AS water_source_label,
       coalesce(texts['has_phone=' || has_phone], has_phone::VARCHAR) AS has_phone_label,
       segment, coalesce(texts['segment=' || segment], segment) AS segment_label
FROM routed LEFT JOIN by_form USING (form_id)
