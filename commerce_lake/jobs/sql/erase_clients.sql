WITH figures (built_as, rows_before, rows_after, rows_changed, money, buyers) AS (
    SELECT
        'clients', (SELECT count(*) FROM clean_clients), count(*),
        (SELECT count(*) FROM (FROM clean_clients_after_erasure EXCEPT FROM clean_clients)),
        NULL, NULL
    FROM clean_clients_after_erasure
    UNION ALL SELECT
        'achats', (SELECT count(*) FROM silver_sales), count(*),
        (SELECT count(*) FROM (FROM silver_sales_after_erasure EXCEPT FROM silver_sales)),
        coalesce(sum(amount), 0)::DOUBLE, NULL
    FROM silver_sales_after_erasure
    UNION ALL SELECT
        'client_summary', (SELECT count(*) FROM client_summary), count(*),
        (SELECT count(*) FROM (FROM client_summary_after_erasure EXCEPT FROM client_summary)),
        coalesce(sum(montant_total::DECIMAL(28, 2)), 0)::DOUBLE, NULL
    FROM client_summary_after_erasure
    UNION ALL SELECT
        'product_analytics', (SELECT count(*) FROM product_analytics), count(*),
        (SELECT count(*) FROM (FROM product_analytics_after_erasure EXCEPT FROM product_analytics)),
        coalesce(sum(revenu_total::DECIMAL(28, 2)), 0)::DOUBLE,
        coalesce(sum(nb_clients_uniques), 0)
    FROM product_analytics_after_erasure
    UNION ALL SELECT
        'monthly_sales', (SELECT count(*) FROM monthly_sales), count(*),
        (SELECT count(*) FROM (FROM monthly_sales_after_erasure EXCEPT FROM monthly_sales)),
        coalesce(sum(revenu_total::DECIMAL(28, 2)), 0)::DOUBLE,
        coalesce(sum(nb_clients_uniques), 0)
    FROM monthly_sales_after_erasure
    UNION ALL SELECT
        'country_analytics', (SELECT count(*) FROM country_analytics), count(*),
        (SELECT count(*) FROM (FROM country_analytics_after_erasure EXCEPT FROM country_analytics)),
        coalesce(sum(revenu_total::DECIMAL(28, 2)), 0)::DOUBLE,
        coalesce(sum(nb_clients_actifs), 0)
    FROM country_analytics_after_erasure
), places (layer, table_name, built_as) AS (
    VALUES
        ('silver', 'clients', 'clients'),
        ('silver', 'achats', 'achats'),
        ('gold', 'client_summary', 'client_summary'),
        ('gold', 'product_analytics', 'product_analytics'),
        ('gold', 'monthly_sales', 'monthly_sales'),
        ('gold', 'country_analytics', 'country_analytics'),
        ('serving', 'clients_summary', 'client_summary'),
        ('serving', 'products_analytics', 'product_analytics'),
        ('serving', 'monthly_sales', 'monthly_sales'),
        ('serving', 'country_analytics', 'country_analytics')
)
SELECT
    layer, table_name, rows_before, rows_after, rows_changed, money::DOUBLE AS revenue,
    buyers::BIGINT AS nb_buyers
FROM places JOIN figures USING (built_as)
