WITH accounts AS (
    SELECT * FROM clean_clients WHERE id_client IS NOT NULL AND nom <> '' AND pays <> ''
), gaps AS (
    -- Two names are at most one edit apart if they read the same around a gap of 0 or 1 letters.
    SELECT id_client, pays, place, md5(left(nom, place) || substr(nom, place + width + 1)) AS around
    FROM accounts, range(length(nom) + 1) AS places (place), range(2) AS widths (width)
    WHERE place + width <= length(nom)
), pairs AS (
    SELECT DISTINCT a.id_client, b.id_client AS other_id
    FROM gaps a JOIN gaps b USING (pays, place, around)
    WHERE a.id_client <> b.id_client
)
SELECT
    a.id_client,
    count(*) OVER (PARTITION BY a.id_client) AS nb_matches,
    other_id AS match_id,
    (a.nom <> b.nom)::INT AS distance,
    coalesce(a.email = b.email, false) AS same_email
FROM pairs
JOIN accounts a USING (id_client)
JOIN accounts b ON b.id_client = other_id
QUALIFY row_number() OVER (PARTITION BY a.id_client ORDER BY distance, other_id) = 1
