WITH marked AS (
    SELECT *, coalesce(
        date_achat - lag(date_achat) OVER (PARTITION BY id_client ORDER BY date_achat)
            > INTERVAL 1800 SECONDS,
        true
    ) AS opens
    FROM on_time_sales
    WHERE id_client IS NOT NULL
)
SELECT
    id_client, min(date_achat) AS started_at, max(date_achat) AS ended_at, count(*) AS nb_purchases,
    sum(amount)::DOUBLE AS revenue
FROM (
    SELECT *, sum(opens::INT) OVER (PARTITION BY id_client ORDER BY date_achat) AS basket_no
    FROM marked
)
GROUP BY id_client, basket_no
