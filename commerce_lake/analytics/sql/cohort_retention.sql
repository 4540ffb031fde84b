WITH members AS (
    SELECT
        id_client,
        strftime(date_inscription, '%Y-%m') AS cohort,
        count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM clean_clients
    WHERE id_client IS NOT NULL AND date_inscription IS NOT NULL
)
SELECT
    cohort,
    date_diff('month', date_inscription, date_achat)::INT AS month_offset,
    cohort_size,
    count(DISTINCT id_client) AS nb_active,
    100 * nb_active / cohort_size AS retention_pct,
    sum(amount)::DOUBLE AS revenue,
    (sum(sum(amount)) OVER (PARTITION BY cohort ORDER BY month_offset))::DOUBLE / cohort_size
        AS cumulative_per_client
FROM members
JOIN silver_sales USING (id_client)
WHERE month_offset >= 0
GROUP BY cohort, month_offset, cohort_size
