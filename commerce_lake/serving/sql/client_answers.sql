-- The fields of an answer about a client.
SELECT
    id_client, nom, email, pays, date_inscription, nb_achats, montant_total, montant_moyen,
    produit_favori, valeur_client
FROM client_summary
