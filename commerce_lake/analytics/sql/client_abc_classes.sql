WITH ranked AS (
    SELECT
        id_client, row_number() OVER by_spend AS position, montant_total,
        montant_total::DECIMAL(28, 2) AS spend,
        sum(spend) OVER by_spend AS so_far,
        sum(spend) OVER () AS whole
    FROM client_summary
    WHERE montant_total > 0
    WINDOW by_spend AS (ORDER BY montant_total DESC, id_client)
)
SELECT
    id_client, position, montant_total,
    100 * so_far::DOUBLE / whole::DOUBLE AS cumulative_pct,
    CASE
        WHEN (so_far - spend) * 100 < whole * 80 THEN 'A'
        WHEN (so_far - spend) * 100 < whole * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
