SELECT form_id, id, id AS id_du_formulaire, form_version AS version_du_formulaire,
       created_at AS date_de_creation, updated_at AS date_de_modification, created_by AS cree_par,
       * EXCLUDE (form_id, id, seq)
FROM live
