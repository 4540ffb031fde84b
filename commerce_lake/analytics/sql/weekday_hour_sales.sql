SELECT
    dayname(slot) AS jour_semaine,
    hour(slot)::INT AS hour_of_day,
    count(amount) AS nb_purchases,
    coalesce(sum(amount), 0)::DOUBLE AS revenue,
    count(DISTINCT id_client) AS nb_buyers,
    sum(amount)::DOUBLE / count(amount) AS mean_amount
FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-08', INTERVAL 1 HOUR) AS any_week (slot)
LEFT JOIN silver_sales ON isodow(date_achat) = isodow(slot) AND hour(date_achat) = hour(slot)
GROUP BY slot
