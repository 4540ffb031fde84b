SELECT
    received_at::DATE AS received_day,
    count(DISTINCT feed_id) AS nb_messages,
    count(DISTINCT id_achat) AS nb_purchase_ids,
    min(received_at) AS first_received,
    max(received_at) AS last_received
FROM feed_achats
GROUP BY received_day
