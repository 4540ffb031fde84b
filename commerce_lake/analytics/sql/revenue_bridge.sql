WITH sold AS (
    SELECT date_trunc('month', date_achat) AS month, produit, count(*) AS units, sum(amount) AS amount
    FROM silver_sales
    WHERE date_achat IS NOT NULL AND produit IS NOT NULL
    GROUP BY ALL
), totals AS (
    SELECT month, sum(amount)::DOUBLE AS revenue FROM sold GROUP BY month
), common AS (
    SELECT
        new.month,
        sum(old.amount)::DOUBLE AS old_revenue,
        sum(new.units) / sum(old.units) AS growth,
        sum(new.units * (old.amount::DOUBLE / old.units)) AS at_old_prices,
        sum(new.amount)::DOUBLE AS new_revenue
    FROM sold old JOIN sold new ON new.produit = old.produit AND new.month = old.month + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT
    strftime(new.month, '%Y-%m') AS annee_mois,
    old.revenue AS previous_revenue,
    coalesce(old_revenue, 0) AS after_dropped,
    coalesce(old_revenue * growth, 0) AS after_volume,
    coalesce(at_old_prices, 0) AS after_mix,
    coalesce(new_revenue, 0) AS after_price,
    new.revenue,
    after_price / nullif(after_mix, 0) * 100 AS price_index
FROM totals old
JOIN totals new ON new.month = old.month + INTERVAL 1 MONTH
LEFT JOIN common ON common.month = new.month
