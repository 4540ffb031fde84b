SELECT
    grouping(pays, produit, annee_mois)::INT AS rolled_up,
    pays, produit, annee_mois,
    count(*) AS nb_purchases,
    sum(amount)::DOUBLE AS revenue,
    count(DISTINCT id_client) AS nb_buyers
FROM silver_sales
GROUP BY CUBE (pays, produit, annee_mois)
HAVING count(*) > 0
