SELECT
    new.id_client,
    if(old.processed_at IS NULL, 'insert', 'update') AS action,
    if(action = 'insert', NULL, concat_ws(
        ',',
        if(new.nom IS DISTINCT FROM old.nom, 'nom', NULL),
        if(new.email IS DISTINCT FROM old.email, 'email', NULL),
        if(new.pays IS DISTINCT FROM old.pays, 'pays', NULL),
        if(new.date_inscription IS DISTINCT FROM old.date_inscription, 'date_inscription', NULL),
        if(new.nb_achats <> old.nb_achats, 'nb_achats', NULL),
        if(new.montant_total <> old.montant_total, 'montant_total', NULL),
        if(new.montant_moyen <> old.montant_moyen, 'montant_moyen', NULL),
        if(new.produit_favori IS DISTINCT FROM old.produit_favori, 'produit_favori', NULL),
        if(new.valeur_client IS DISTINCT FROM old.valeur_client, 'valeur_client', NULL)
    )) AS changed_fields,
    old.montant_total AS old_total,
    new.montant_total AS new_total
FROM client_summary_after_feeds new
LEFT JOIN client_summary old ON old.id_client IS NOT DISTINCT FROM new.id_client
WHERE changed_fields IS DISTINCT FROM ''
