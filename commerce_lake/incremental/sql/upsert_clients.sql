WITH latest AS (SELECT * FROM client_rows WHERE line_no IS NULL AND from_end = 1)
SELECT
    new.id_client, new.nom, new.email, new.date_inscription, new.pays, new.is_email_valid,
    CASE
        WHEN old.processed_at IS NULL THEN 'inserted'
        WHEN (new.nom, new.email, new.date_inscription, new.pays)
            IS DISTINCT FROM (old.nom, old.email, old.date_inscription, old.pays) THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM latest new
LEFT JOIN clean_clients old ON old.id_client IS NOT DISTINCT FROM new.id_client
UNION ALL
SELECT * EXCLUDE (processed_at), 'unchanged'
FROM clean_clients old
ANTI JOIN latest new ON old.id_client IS NOT DISTINCT FROM new.id_client
