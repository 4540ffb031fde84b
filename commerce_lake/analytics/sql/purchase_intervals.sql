WITH days AS (
    SELECT
        *,
        day - lag(day) OVER (PARTITION BY id_client ORDER BY day) AS gap,
        year(day) * 12 + month(day) AS month_no,
        month_no - dense_rank() OVER (PARTITION BY id_client ORDER BY month_no) AS run
    FROM purchase_days
    WHERE day < '2025-03-01'
)
SELECT
    id_client, count(*) AS nb_days, avg(gap) AS mean_gap, median(gap) AS median_gap,
    max(gap)::INT AS max_gap, max(streak)::INT AS longest_streak,
    DATE '2025-03-01' - max(day) > max(gap) AS overdue
FROM (SELECT *, count(DISTINCT month_no) OVER (PARTITION BY id_client, run) AS streak FROM days)
GROUP BY id_client
HAVING count(*) >= 2
