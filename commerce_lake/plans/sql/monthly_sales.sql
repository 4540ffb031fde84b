SELECT
    annee_mois,
    count(id_achat) AS nb_ventes,
    round_even(sum(amount)::DOUBLE * 100, 0) / 100 AS revenu_total,
    round_even(sum(amount)::DOUBLE / count(*) * 100, 0) / 100 AS panier_moyen,
    count(DISTINCT id_client) AS nb_clients_uniques,
    first(produit ORDER BY product_revenue DESC, produit) FILTER (produit IS NOT NULL)
        AS top_produit,
    TIMESTAMP '2025-03-01 12:00:00' AS processed_at
FROM (
    SELECT *, sum(amount) OVER (PARTITION BY annee_mois, produit) AS product_revenue
    FROM silver_sales
    WHERE date_achat IS NOT NULL
)
GROUP BY annee_mois
