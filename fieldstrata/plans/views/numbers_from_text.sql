try_cast(regexp_extract(age, '^-?\d+(\.\d+)?$') AS DOUBLE) AS age,
try_cast(regexp_extract(hh_size, '^-?\d+(\.\d+)?$') AS DOUBLE) AS hh_size,
try_cast(regexp_extract(children, '^-?\d+(\.\d+)?$') AS DOUBLE) AS children,
try_cast(regexp_extract(spend, '^-?\d+(\.\d+)?$') AS DOUBLE) AS spend,
try_cast(regexp_extract(savings, '^-?\d+(\.\d+)?$') AS DOUBLE) AS savings,
try_cast(regexp_extract(clinic_km, '^-?\d+(\.\d+)?$') AS DOUBLE) AS clinic_km
