SELECT
    'clients' AS table_name,
    (SELECT count(*) FROM raw_clients) AS rows_raw,
    count(*) AS rows_clean,
    count(date_inscription) AS rows_dated,
    count(DISTINCT id_client) AS nb_clients,
    NULL::DOUBLE AS revenue
FROM clean_clients
UNION ALL
SELECT
    'achats', (SELECT count(*) FROM raw_achats), count(*), count(date_achat),
    count(DISTINCT id_client), coalesce(sum(amount), 0)::DOUBLE
FROM silver_sales
