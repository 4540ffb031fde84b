SELECT
    day + age::INT AS sale_day,
    count(DISTINCT id_client) FILTER (age < 1) AS active_1d,
    count(DISTINCT id_client) FILTER (age < 7) AS active_7d,
    count(DISTINCT id_client) AS active_30d,
    active_1d / active_30d AS stickiness
FROM (SELECT *, unnest(range(30)) AS age FROM purchase_days)
GROUP BY sale_day
