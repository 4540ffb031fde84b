SELECT id_achat, id_client, date_achat, montant, produit, origin FROM silver_sales_after_feeds
