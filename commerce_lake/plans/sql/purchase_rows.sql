-- The export's purchase rows and then the feed's, cleaned. amount is montant as an exact decimal.
WITH arrivals AS (
    SELECT
        *,
        row_number() OVER (ORDER BY line_no NULLS LAST, received_at, feed_id) AS arrival_no,
        CASE WHEN regexp_full_match(montant, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND TRY_CAST(montant AS DOUBLE) > 0 AND TRY_CAST(montant AS DOUBLE) < 1e14
            THEN TRY_CAST(montant AS DOUBLE) END AS price
    FROM (SELECT * FROM raw_achats UNION ALL BY NAME SELECT * FROM feed_achats)
)
SELECT
    line_no,
    received_at,
    feed_id,
    row_number() OVER (PARTITION BY id_achat ORDER BY arrival_no) AS copy_no,
    row_number() OVER (PARTITION BY id_achat ORDER BY arrival_no DESC) AS from_end,
    id_achat,
    id_client,
    CASE WHEN regexp_full_match(date_achat, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND date_achat[1:4] BETWEEN '1678' AND '2261'
        THEN TRY_CAST(date_achat AS TIMESTAMP) END AS date_achat,
    price AS montant,
    price::VARCHAR::DECIMAL(28, 6) AS amount,
    titled AS produit
FROM arrivals
LEFT JOIN cleaned_texts ON raw = arrivals.produit
