SELECT
    * EXCLUDE (processed_at),
    EXISTS (
        SELECT 1 FROM silver_sales_after_feeds s
        WHERE s.annee_mois = m.annee_mois AND origin <> 'stored'
    ) AS refreshed
FROM monthly_sales_after_feeds m
