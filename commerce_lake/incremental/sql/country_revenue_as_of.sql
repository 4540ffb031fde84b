WITH located AS (
    SELECT annee_mois, amount, h.pays, s.pays AS current_pays
    FROM silver_sales_after_feeds s
    JOIN client_history h ON h.id_client = s.id_client
    WHERE date_achat IS NOT NULL AND (version_no = 1 OR valid_from <= date_achat)
    QUALIFY version_no = max(version_no) OVER (PARTITION BY id_achat)
)
SELECT
    annee_mois, pays, count(*) AS nb_purchases, sum(amount)::DOUBLE AS revenue,
    count(*) FILTER (pays IS DISTINCT FROM current_pays) AS nb_moved
FROM located
GROUP BY ALL
