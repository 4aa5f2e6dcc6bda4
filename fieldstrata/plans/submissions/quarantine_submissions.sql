SELECT DISTINCT seq, column_name, form_id, if(raw_value IS NULL, 'null', 'malformed') AS reason, raw_value
FROM (
    SELECT seq, form_id,
           unnest(['id_du_formulaire', 'date_de_modification', 'date_de_creation',
                   'latitude', 'longitude', 'altitude', 'precision']) AS column_name,
           unnest([raw.id_du_formulaire, raw.date_de_modification, raw.date_de_creation,
                   raw.latitude, raw.longitude, raw.altitude, raw.precision]) AS raw_value,
           unnest([id IS NULL, updated_at IS NULL, created_at IS NULL, latitude IS NULL,
                   longitude IS NULL, altitude IS NULL, "precision" IS NULL]) AS not_cast
    FROM cleaned_rows
)
WHERE not_cast AND (raw_value IS NOT NULL OR column_name IN ('id_du_formulaire', 'date_de_modification'))
