SELECT
    pays,
    row_number() OVER (PARTITION BY pays ORDER BY sum(amount) DESC, produit) AS position,
    produit,
    count(*) AS nb_purchases,
    sum(amount)::DOUBLE AS revenue,
    100 * revenue / nullif(sum(sum(amount)) OVER (PARTITION BY pays), 0)::DOUBLE AS share_pct,
    share_pct / 100 * (sum(sum(amount)) OVER ())::DOUBLE
        / nullif(sum(sum(amount)) OVER (PARTITION BY produit), 0)::DOUBLE AS affinity
FROM silver_sales
WHERE pays IS NOT NULL AND produit IS NOT NULL
GROUP BY pays, produit
QUALIFY position <= 5
