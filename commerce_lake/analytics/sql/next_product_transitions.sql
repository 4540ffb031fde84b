WITH steps AS (
    SELECT
        lag(produit) OVER in_time AS from_produit,
        produit AS to_produit,
        date_diff('second', lag(date_achat) OVER in_time, date_achat) AS waited
    FROM silver_sales
    WHERE id_client IS NOT NULL AND date_achat IS NOT NULL AND produit IS NOT NULL
    WINDOW in_time AS (PARTITION BY id_client ORDER BY date_achat, id_achat NULLS FIRST)
)
SELECT
    from_produit, to_produit,
    count(*) AS nb_transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_produit) AS probability,
    avg(waited) AS mean_seconds
FROM steps
WHERE from_produit IS NOT NULL
GROUP BY from_produit, to_produit
