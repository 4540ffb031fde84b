WITH active AS (
    SELECT *, start = min(start) OVER (PARTITION BY id_client) AS is_first
    FROM (SELECT DISTINCT id_client, date_trunc('month', day) AS start FROM purchase_days)
)
SELECT
    strftime(coalesce(now.start, was.start + INTERVAL 1 MONTH), '%Y-%m') AS annee_mois,
    count(now.start) AS nb_active,
    count(*) FILTER (now.is_first) AS nb_new,
    count(now.start) FILTER (was.start IS NOT NULL) AS nb_retained,
    count(*) FILTER (NOT now.is_first AND was.start IS NULL) AS nb_returned,
    count(*) FILTER (now.start IS NULL) AS nb_lapsed
FROM active now
FULL JOIN active was ON was.id_client = now.id_client AND was.start + INTERVAL 1 MONTH = now.start
GROUP BY annee_mois
