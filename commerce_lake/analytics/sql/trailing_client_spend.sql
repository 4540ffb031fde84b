SELECT
    id_achat, id_client, date_achat,
    count(*) OVER lately AS nb_30d,
    coalesce(sum(amount) OVER lately, 0)::DOUBLE AS spend_30d,
    coalesce(sum(amount) OVER ever, 0)::DOUBLE AS spend_before,
    date_diff('second', max(date_achat) OVER ever, date_achat) AS seconds_since_last
FROM silver_sales
WHERE id_client IS NOT NULL AND date_achat IS NOT NULL
WINDOW
    lately AS (
        PARTITION BY id_client ORDER BY date_achat
        RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 SECOND PRECEDING
    ),
    ever AS (
        PARTITION BY id_client ORDER BY date_achat
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
    )
