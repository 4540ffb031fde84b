SELECT id_client, field_name, montant_total
FROM (
    SELECT *, unnest([
        if(id_client IS NULL, 'id_client', NULL),
        if(nom IS NULL, 'nom', NULL),
        if(email IS NULL, 'email', NULL),
        if(pays IS NULL, 'pays', NULL),
        if(nb_achats IS NULL, 'nb_achats', NULL),
        if(montant_total IS NULL, 'montant_total', NULL),
        if(montant_moyen IS NULL, 'montant_moyen', NULL),
        if(valeur_client IS NULL, 'valeur_client', NULL)
    ]) AS field_name
    FROM client_summary
)
WHERE field_name IS NOT NULL
