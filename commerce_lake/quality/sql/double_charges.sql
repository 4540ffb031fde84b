SELECT * REPLACE (seconds_apart::INT AS seconds_apart)
FROM (
    SELECT
        id_achat, id_client, produit, montant,
        lag(id_achat) OVER charges AS previous_id_achat,
        date_diff('second', lag(date_achat) OVER charges, date_achat) AS seconds_apart
    FROM silver_sales
    WHERE COLUMNS(['id_achat', 'id_client', 'date_achat', 'produit']) IS NOT NULL
    WINDOW charges AS (PARTITION BY id_client, produit, montant ORDER BY date_achat, id_achat)
)
WHERE seconds_apart <= 60
