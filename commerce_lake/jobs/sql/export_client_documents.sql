SELECT
    id_client, nom, montant_total, valeur_client,
    strftime(dernier_achat, '%Y-%m-%dT%H:%M:%S') AS dernier_achat,
    17 AS nb_members,
    (17 - list_count([UNPACK(COLUMNS(*)::VARCHAR)]))::INT AS nb_nulls
FROM client_summary
