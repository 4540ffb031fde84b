SELECT
    produit,
    count(id_achat) AS nb_ventes,
    round_even(sum(amount)::DOUBLE * 100, 0) / 100 AS revenu_total,
    round_even(sum(amount)::DOUBLE / count(*) * 100, 0) / 100 AS prix_moyen,
    min(montant) AS prix_min,
    max(montant) AS prix_max,
    count(DISTINCT id_client) AS nb_clients_uniques,
    min(date_achat) AS premiere_vente,
    max(date_achat) AS derniere_vente,
    round_even(sum(amount)::DOUBLE / nullif(sum(sum(amount)) OVER (), 0)::DOUBLE * 100 * 100, 0)
        / 100 AS part_marche_pct,
    TIMESTAMP '2025-03-01 12:00:00' AS processed_at
FROM silver_sales
WHERE produit IS NOT NULL
GROUP BY produit
