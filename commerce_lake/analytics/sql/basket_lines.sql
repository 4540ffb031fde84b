-- Dated purchases of known clients, each with the number of its basket within the client.
SELECT *, sum(opens::INT) OVER (PARTITION BY id_client ORDER BY date_achat) AS basket_no
FROM (
    SELECT *, coalesce(
        date_achat - lag(date_achat) OVER (PARTITION BY id_client ORDER BY date_achat)
            > INTERVAL 1800 SECONDS,
        true
    ) AS opens
    FROM silver_sales
    WHERE id_client IS NOT NULL AND date_achat IS NOT NULL
)
