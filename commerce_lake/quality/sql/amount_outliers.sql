WITH prices AS (
    SELECT produit, count(*) AS n, list(amount ORDER BY amount) AS amounts
    FROM silver_sales
    GROUP BY produit
    HAVING n >= 20
), quartiles AS (
    SELECT
        produit,
        amounts[ceil(n / 4)::BIGINT] AS low,
        amounts[ceil(n / 2)::BIGINT] AS middle,
        amounts[ceil(3 * n / 4)::BIGINT] AS high
    FROM prices
)
SELECT
    id_achat, produit, montant, low::DOUBLE AS q1, middle::DOUBLE AS median, high::DOUBLE AS q3,
    if(amount < low, 'low', 'high') AS side
FROM silver_sales
JOIN quartiles USING (produit)
WHERE amount < low - 3 * (high - low) OR amount > high + 3 * (high - low)
