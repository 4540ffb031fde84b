SELECT
    date_achat::DATE AS sale_day, pays, count(*) AS nb_purchases, sum(amount)::DOUBLE AS revenue,
    count(DISTINCT id_client) AS nb_buyers
FROM on_time_sales
GROUP BY ALL
