-- Every raw row with its copies merged and its standard fields cast.
SELECT *,
       id IS NOT NULL AND updated_at IS NOT NULL
           AND (date_de_creation IS NULL) = (created_at IS NULL)
           AND (raw.latitude IS NULL) = (latitude IS NULL)
           AND (raw.longitude IS NULL) = (longitude IS NULL)
           AND (raw.altitude IS NULL) = (altitude IS NULL)
           AND (raw.precision IS NULL) = ("precision" IS NULL) AS is_valid
FROM (
    SELECT s AS raw, seq, form_id, received_at, is_deleted, date_de_creation,
           try_cast(regexp_extract(id_du_formulaire, '^[0-9]{1,18}$') AS BIGINT) AS id,
           version_du_formulaire AS form_version,
           try_strptime(regexp_extract(date_de_creation, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
                        '%Y-%m-%d %H:%M:%S') AS created_at,
           try_strptime(regexp_extract(date_de_modification, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
                        '%Y-%m-%d %H:%M:%S') AS updated_at,
           cree_par AS created_by,
           try_cast(regexp_extract(s.latitude, '^-?\d+(\.\d+)?$') AS DOUBLE) AS latitude,
           try_cast(regexp_extract(s.longitude, '^-?\d+(\.\d+)?$') AS DOUBLE) AS longitude,
           try_cast(regexp_extract(s.altitude, '^-?\d+(\.\d+)?$') AS DOUBLE) AS altitude,
           try_cast(regexp_extract(s.precision, '^-?\d+(\.\d+)?$') AS DOUBLE) AS "precision",
           location_w4k2 AS location,
           coalesce(age_q7d1, age_c4m8, age_v2s5, age_old) AS age,
           coalesce(hh_size_t5b3, hh_size_d9w1) AS hh_size,
           coalesce(children_y3p6, children_j5a9) AS children,
           coalesce(spend_z9c4, spend_a6t2, spend_l8y3) AS spend,
           coalesce(savings_u0g9, savings_k7h2) AS savings,
           coalesce(clinic_km_s2e4, clinic_km_n4q6) AS clinic_km,
           coalesce(livelihood_m2x8, livelihood_b7r3, livelihood_p0f4, livelihood_old) AS livelihood,
           coalesce(education_x1k5, education_f6n0) AS education,
           coalesce(water_source_h1v7, water_source_e8z0) AS water_source,
           coalesce(has_phone_r8j5, has_phone_g3u7) AS has_phone,
           assets_i6o1 AS assets, occupation_o9l7 AS occupation, consent, remarks
    FROM submissions s
)
