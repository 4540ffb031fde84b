WITH exclusions AS (
    SELECT
        amount,
        unnest(['client_summary', 'product_analytics', 'monthly_sales', 'country_analytics'])
            AS table_name,
        unnest([id_client IS NULL, produit IS NULL, date_achat IS NULL, pays IS NULL]) AS left_out
    FROM silver_sales
)
SELECT
    table_name,
    coalesce(sum(amount), 0)::DOUBLE AS silver_revenue,
    revenue AS mart_revenue,
    count(*) FILTER (left_out) AS excluded_rows,
    coalesce(sum(amount) FILTER (left_out), 0)::DOUBLE AS excluded_revenue,
    (coalesce(sum(amount) FILTER (NOT left_out), 0) - revenue::DECIMAL(28, 2))::DOUBLE
        AS rounding_gap
FROM build_gold
LEFT JOIN exclusions USING (table_name)
GROUP BY table_name, revenue
