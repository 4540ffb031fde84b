SELECT
    id_achat, id_client, date_achat, date_inscription, montant,
    CASE
        WHEN date_achat > TIMESTAMP '2025-03-01 12:00:00' THEN 'future'
        WHEN date_achat < date_inscription THEN 'before_signup'
    END AS problem,
    abs(date_achat::DATE - if(problem = 'future', DATE '2025-03-01', date_inscription::DATE))::INT
        AS days_off
FROM silver_sales
WHERE problem IS NOT NULL
