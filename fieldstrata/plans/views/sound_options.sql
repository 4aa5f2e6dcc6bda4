-- The options that are not void.
SELECT * FROM (SELECT row_id, form_id, option_kind, unnest(config) FROM config_options)
WHERE CASE
    WHEN option_kind = 'calculate' THEN src_question IN ('spend', 'savings', 'clinic_km')
        AND regexp_full_match(formula, replace(
            'X [-+*/] X', 'X', '(age|hh_size|children|spend|savings|clinic_km|-?\d+(\.\d+)?)'))
    WHEN option_kind = 'recode'
        THEN src_question IN ('livelihood', 'education', 'water_source') AND recodes IS NOT NULL
    WHEN option_kind IS DISTINCT FROM 'hide' THEN false
    WHEN src_question IN ('age', 'hh_size', 'children') THEN regexp_full_match(constant, '\d{1,18}')
    WHEN src_question IN ('spend', 'savings', 'clinic_km') THEN regexp_full_match(constant, '-?\d+(\.\d+)?')
    WHEN src_question IN ('livelihood', 'education', 'water_source') THEN trim(constant, ' ') != ''
    WHEN src_question = 'has_phone' THEN constant IN ('true', 'false')
END
