WITH months AS (
    SELECT pays, annee_mois, date_trunc('month', date_achat) AS start, sum(amount) AS amount
    FROM silver_sales
    WHERE pays IS NOT NULL AND date_achat IS NOT NULL
    GROUP BY ALL
)
SELECT
    t.pays, t.annee_mois,
    t.amount::DOUBLE AS revenue,
    100 * (t.amount - m.amount)::DOUBLE / nullif(m.amount, 0)::DOUBLE AS mom_pct,
    100 * (t.amount - y.amount)::DOUBLE / nullif(y.amount, 0)::DOUBLE AS yoy_pct,
    (sum(t.amount) OVER (PARTITION BY t.pays, year(t.start) ORDER BY t.start))::DOUBLE
        AS ytd_revenue
FROM months t
LEFT JOIN months m ON m.pays = t.pays AND m.start = t.start - INTERVAL 1 MONTH
LEFT JOIN months y ON y.pays = t.pays AND y.start = t.start - INTERVAL 1 YEAR
