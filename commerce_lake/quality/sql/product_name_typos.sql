WITH names AS (
    SELECT produit, count(*) AS n, sum(amount)::DOUBLE AS revenue, length(produit) AS size
    FROM silver_sales
    WHERE produit <> ''
    GROUP BY produit
), pairs AS MATERIALIZED (
    SELECT
        a.produit, b.produit AS suggested, a.n AS nb_purchases, a.revenue,
        b.n AS suggested_purchases,
        regexp_extract_all(a.produit || b.produit, '[^[:ascii:]]') AS wide
    FROM (SELECT *, unnest(range(size - 2, size + 3)) AS near_size FROM names) a
    JOIN names b ON b.size = a.near_size AND b.n >= 10 * a.n
), distances AS MATERIALIZED (
    -- levenshtein counts bytes, so control characters stand in for those of several bytes.
    SELECT
        *,
        coalesce(array_to_string(list_sort(list_distinct(wide)), ''), '') AS originals,
        array_to_string([chr(code::INT) FOR code IN range(10, 32)], '') AS stand_ins,
        levenshtein(
            translate(produit, originals, stand_ins), translate(suggested, originals, stand_ins)
        )::INT AS distance
    FROM pairs
)
SELECT produit, suggested, distance, nb_purchases, revenue, suggested_purchases
FROM distances
WHERE distance <= 2
QUALIFY row_number() OVER (
    PARTITION BY produit ORDER BY distance, suggested_purchases DESC, suggested
) = 1
