SELECT
    row_number() OVER (ORDER BY annee_mois) AS position,
    * EXCLUDE (processed_at),
    count(*) OVER () AS total
FROM monthly_sales
