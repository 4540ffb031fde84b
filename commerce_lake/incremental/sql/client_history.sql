WITH openers AS (
    SELECT *
    FROM client_rows
    WHERE id_client IS NOT NULL AND (line_no IS NULL OR copy_no = 1)
    QUALIFY (nom, email, date_inscription, pays) IS DISTINCT FROM
        lag((nom, email, date_inscription, pays)) OVER (PARTITION BY id_client ORDER BY copy_no)
)
SELECT
    id_client,
    (row_number() OVER in_time)::INT AS version_no,
    nom, email, date_inscription, pays,
    received_at AS valid_from,
    lead(received_at) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM openers
WINDOW in_time AS (PARTITION BY id_client ORDER BY copy_no)
