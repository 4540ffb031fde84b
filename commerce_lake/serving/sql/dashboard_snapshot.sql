SELECT
    'kpis' AS panel,
    unnest([1, 2, 3, 4])::BIGINT AS position,
    unnest(['total_clients', 'total_achats', 'chiffre_affaires', 'panier_moyen']) AS label,
    unnest([total_clients, total_achats, chiffre_affaires, panier_moyen]) AS figure
FROM global_kpis
UNION ALL
SELECT 'months', position, annee_mois, revenu_total FROM sales_by_month
UNION ALL
SELECT 'products', position, produit, revenu_total FROM list_products WHERE position <= 10
UNION ALL
SELECT 'countries', position, pays, share_pct
FROM sales_by_country JOIN country_revenue_share USING (pays)
UNION ALL
SELECT 'clients', position, nom, montant_total FROM top_clients WHERE ranked_by = 'montant_total'
