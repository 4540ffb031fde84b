SELECT
    a.id_client, a.received_at AS arrived_at, a.pays, count(amount) AS nb_purchases,
    coalesce(sum(amount), 0)::DOUBLE AS revenue, min(s.received_at) AS first_received
FROM client_rows a
LEFT JOIN silver_sales_after_feeds s ON s.id_client = a.id_client
    AND s.received_at
        BETWEEN a.received_at - INTERVAL 24 HOURS AND a.received_at + INTERVAL 168 HOURS
WHERE a.id_client IS NOT NULL AND a.line_no IS NULL AND a.copy_no = 1
GROUP BY ALL
