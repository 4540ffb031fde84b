SELECT row_number() OVER (ORDER BY revenu_total DESC, pays) AS position, * EXCLUDE (processed_at)
FROM country_analytics
