WITH mart_rows (table_name, purchases, money) AS (
    SELECT 'client_summary', nb_achats, montant_total FROM client_summary
    UNION ALL SELECT 'product_analytics', nb_ventes, revenu_total FROM product_analytics
    UNION ALL SELECT 'monthly_sales', nb_ventes, revenu_total FROM monthly_sales
    UNION ALL SELECT 'country_analytics', nb_achats, revenu_total FROM country_analytics
)
SELECT
    table_name,
    count(purchases) AS nb_rows,
    coalesce(sum(purchases), 0)::BIGINT AS nb_purchases,
    coalesce(sum(money::DECIMAL(28, 2)), 0)::DOUBLE AS revenue
FROM unnest(['client_summary', 'product_analytics', 'monthly_sales', 'country_analytics'])
    AS marts (table_name)
LEFT JOIN mart_rows USING (table_name)
GROUP BY table_name
