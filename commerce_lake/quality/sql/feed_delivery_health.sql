WITH messages AS (
    SELECT
        feed_id,
        received_at::DATE AS received_day,
        if(date_achat <= received_at, date_sub('hour', date_achat, received_at), NULL) AS delay,
        count(*) AS deliveries
    FROM purchase_rows
    WHERE feed_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    received_day,
    count(*) AS nb_messages,
    (sum(deliveries) - count(*))::BIGINT AS nb_redeliveries,
    count(*) - count(delay) AS nb_misdated,
    median(delay) AS median_delay_hours,
    quantile_cont(delay, 0.95) AS p95_delay_hours,
    max(delay) AS max_delay_hours
FROM messages
GROUP BY received_day
