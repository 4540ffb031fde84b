SELECT
    pays,
    revenu_total,
    100 * revenu_total / nullif(sum(revenu_total::DECIMAL(28, 2)) OVER (), 0)::DOUBLE AS share_pct
FROM country_analytics
