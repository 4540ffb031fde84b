SELECT
    id_client, min(date_achat) AS started_at, max(date_achat) AS ended_at, count(*) AS nb_purchases,
    count(DISTINCT produit) AS nb_products, sum(amount)::DOUBLE AS revenue
FROM basket_lines
GROUP BY id_client, basket_no
