SELECT
    date_achat::DATE - age::INT AS window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY sum(amount) DESC, produit) AS position,
    produit,
    count(*) AS nb_purchases,
    sum(amount)::DOUBLE AS revenue
FROM (SELECT *, unnest(range(7)) AS age FROM on_time_sales)
WHERE produit IS NOT NULL
GROUP BY window_start, produit
QUALIFY position <= 5
