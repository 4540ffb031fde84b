WITH members AS (
    SELECT
        strftime(c.date_inscription, '%Y-%m') AS cohort,
        c.pays,
        min(date_achat)::DATE - c.date_inscription::DATE AS delay,
        count(DISTINCT date_achat::DATE) AS nb_days
    FROM clean_clients c
    LEFT JOIN silver_sales s ON s.id_client = c.id_client AND date_achat >= c.date_inscription
    WHERE c.id_client IS NOT NULL AND c.date_inscription IS NOT NULL
    GROUP BY c.id_client, c.date_inscription, c.pays
)
SELECT
    cohort, pays,
    count(*) AS nb_clients,
    count(delay) AS nb_buyers,
    count(*) FILTER (delay <= 7) AS nb_within_7d,
    count(*) FILTER (delay <= 30) AS nb_within_30d,
    count(*) FILTER (nb_days >= 2) AS nb_repeat,
    median(delay) AS median_delay
FROM members
GROUP BY ALL
