SELECT
    id_client,
    count(*) AS nb_purchases,
    sum(amount)::DOUBLE AS lost_revenue,
    min(date_achat) AS first_purchase,
    max(date_achat) AS last_purchase,
    EXISTS (SELECT 1 FROM feed_clients f WHERE f.id_client IS NOT DISTINCT FROM p.id_client)
        AS arrives_later
FROM purchase_rows p
WHERE line_no IN (SELECT line_no FROM quarantine_purchases WHERE reason = 'orphan')
GROUP BY id_client
