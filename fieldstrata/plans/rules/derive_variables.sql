SELECT respondent_id, form_id, spend, savings, clinic_km, livelihood, education, water_source, n_applied
FROM derived
