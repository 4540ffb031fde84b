SELECT
    ranked_by,
    row_number() OVER (PARTITION BY ranked_by ORDER BY figure DESC, produit) AS position,
    produit, nb_ventes, revenu_total, prix_moyen, nb_clients_uniques, part_marche_pct
FROM (
    SELECT
        *,
        unnest(['revenu_total', 'nb_ventes', 'nb_clients_uniques']) AS ranked_by,
        unnest([revenu_total, nb_ventes, nb_clients_uniques]) AS figure
    FROM product_analytics
)
QUALIFY position <= 5
