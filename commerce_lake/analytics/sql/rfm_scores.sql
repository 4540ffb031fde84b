SELECT
    id_client,
    (DATE '2025-03-01' - max(date_achat)::DATE)::INT AS recency_days,
    count(*) AS frequency,
    sum(amount)::DOUBLE AS spend,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY sum(amount)) - 1) // count(*) OVER ())::INT AS m_score
FROM silver_sales
WHERE id_client IS NOT NULL AND date_achat < '2025-03-01'
GROUP BY id_client
