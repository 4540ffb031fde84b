SELECT id_achat, id_client, date_achat, montant, produit, received_at
FROM silver_sales_after_feeds
WHERE origin = 'feed'
