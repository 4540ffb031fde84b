SELECT
    produit, annee_mois,
    count(*) AS nb_purchases,
    sum(amount)::DOUBLE AS revenue,
    count(DISTINCT id_client) AS nb_buyers,
    100 * revenue / nullif(sum(sum(amount)) OVER (PARTITION BY annee_mois), 0)::DOUBLE AS share_pct,
    rank() OVER (PARTITION BY annee_mois ORDER BY sum(amount) DESC) AS revenue_rank
FROM silver_sales
WHERE produit IS NOT NULL AND date_achat IS NOT NULL
GROUP BY produit, annee_mois
