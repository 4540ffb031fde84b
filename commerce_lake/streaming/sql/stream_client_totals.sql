SELECT
    id_client, count(*) AS nb_purchases, sum(amount)::DOUBLE AS spend, max(montant) AS max_amount,
    max(date_achat) AS last_purchase,
    first(produit ORDER BY times DESC, produit) FILTER (produit IS NOT NULL) AS produit_favori
FROM (
    SELECT *, count(*) OVER (PARTITION BY id_client, produit) AS times
    FROM silver_sales_after_feeds
    WHERE origin = 'feed' AND id_client IS NOT NULL
)
GROUP BY id_client
