-- The distinct days on which each known client bought.
SELECT DISTINCT id_client, date_achat::DATE AS day
FROM silver_sales
WHERE id_client IS NOT NULL AND date_achat IS NOT NULL
