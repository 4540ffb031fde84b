WITH RECURSIVE accounts AS (
    SELECT * FROM client_summary WHERE id_client IS NOT NULL
), links (id_client, other_id) AS (
    SELECT a.id_client, b.id_client FROM accounts a JOIN accounts b USING (email)
    WHERE a.is_email_valid
    UNION
    SELECT a.id_client, b.id_client
    FROM accounts a JOIN accounts b USING (nom, pays, date_inscription)
    WHERE nom <> '' AND pays <> ''
), reached (id_client, origin) AS (
    SELECT id_client, id_client FROM accounts
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (id_client) WHERE origin < other_id
)
SELECT
    id_client,
    group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    (sum(montant_total::DECIMAL(28, 2)) OVER (PARTITION BY group_id))::DOUBLE AS group_spend
FROM (SELECT id_client, min(origin) AS group_id FROM reached GROUP BY id_client)
JOIN accounts USING (id_client)
