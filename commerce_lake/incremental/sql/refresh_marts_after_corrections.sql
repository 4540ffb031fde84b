SELECT
    'client_summary' AS table_name, id_client::VARCHAR AS mart_key, nb_achats AS nb_purchases,
    montant_total AS revenue, montant_moyen AS mean_amount, montant_min AS min_amount,
    montant_max AS max_amount, premier_achat AS first_purchase, dernier_achat AS last_purchase,
    NULL::BIGINT AS nb_buyers, NULL::BIGINT AS nb_clients, produit_favori AS best_product,
    valeur_client AS client_value, NULL::DOUBLE AS pct
FROM client_summary_after_corrections
UNION ALL SELECT
    'product_analytics', produit, nb_ventes, revenu_total, prix_moyen, prix_min, prix_max,
    premiere_vente, derniere_vente, nb_clients_uniques, NULL, NULL, NULL, part_marche_pct
FROM product_analytics_after_corrections
UNION ALL SELECT
    'monthly_sales', annee_mois, nb_ventes, revenu_total, panier_moyen, NULL, NULL,
    NULL, NULL, nb_clients_uniques, NULL, top_produit, NULL, NULL
FROM monthly_sales_after_corrections
UNION ALL SELECT
    'country_analytics', pays, nb_achats, revenu_total, panier_moyen, NULL, NULL,
    NULL, NULL, nb_clients_actifs, nb_clients_total, NULL, revenu_par_client, taux_conversion_pct
FROM country_analytics_after_corrections
