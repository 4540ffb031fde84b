WITH sold AS (
    SELECT pays, date_achat::DATE AS day, count(*) AS n, sum(amount) AS amount
    FROM silver_sales
    WHERE pays IS NOT NULL AND date_achat IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT pays, unnest(range(start, start + INTERVAL 1 MONTH, INTERVAL 1 DAY))::DATE AS sale_day
    FROM (SELECT DISTINCT pays, date_trunc('month', day) AS start FROM sold)
)
SELECT
    c.pays, sale_day,
    coalesce(sum(n) FILTER (day = sale_day), 0)::BIGINT AS nb_purchases,
    coalesce(sum(amount) FILTER (day = sale_day), 0)::DOUBLE AS revenue,
    coalesce(sum(amount) FILTER (day > sale_day - 7), 0)::DOUBLE / 7 AS mean_7d,
    coalesce(sum(amount), 0)::DOUBLE / 28 AS mean_28d
FROM calendar c
LEFT JOIN sold s ON s.pays = c.pays AND day BETWEEN sale_day - 27 AND sale_day
GROUP BY ALL
