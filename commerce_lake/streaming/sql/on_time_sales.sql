-- The feed's kept purchases that arrived within two days of being made.
SELECT *
FROM silver_sales_after_feeds
WHERE received_at BETWEEN date_achat AND date_achat + INTERVAL 48 HOURS
