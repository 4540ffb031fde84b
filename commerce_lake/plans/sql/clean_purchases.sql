SELECT
    id_achat, id_client, date_achat, montant, produit,
    year(date_achat)::INT AS annee_achat,
    month(date_achat)::INT AS mois_achat,
    day(date_achat)::INT AS jour_achat,
    dayname(date_achat) AS jour_semaine,
    TIMESTAMP '2025-03-01 12:00:00' AS processed_at
FROM silver_sales
