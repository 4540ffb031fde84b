SELECT
    row_number() OVER (ORDER BY revenu_total DESC, produit) AS position,
    produit, nb_ventes, revenu_total, prix_moyen, nb_clients_uniques, part_marche_pct,
    count(*) OVER () AS total
FROM product_analytics
