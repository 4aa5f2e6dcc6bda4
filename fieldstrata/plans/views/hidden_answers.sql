coalesce(cast_to_type(constants['age'], age), age) AS age,
coalesce(cast_to_type(constants['hh_size'], hh_size), hh_size) AS hh_size,
coalesce(cast_to_type(constants['children'], children), children) AS children,
coalesce(cast_to_type(constants['spend'], spend), spend) AS spend,
coalesce(cast_to_type(constants['savings'], savings), savings) AS savings,
coalesce(cast_to_type(constants['clinic_km'], clinic_km), clinic_km) AS clinic_km,
coalesce(constants['livelihood'], livelihood) AS livelihood,
coalesce(constants['education'], education) AS education,
coalesce(constants['water_source'], water_source) AS water_source,
coalesce(cast_to_type(constants['has_phone'], has_phone), has_phone) AS has_phone
