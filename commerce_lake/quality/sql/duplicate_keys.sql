WITH keyed (table_name, key_value, line_no, content) AS (
    SELECT 'clients', id_client, line_no, [nom, email, date_inscription, pays] FROM raw_clients
    UNION ALL
    SELECT 'achats', id_achat, line_no, [id_client::VARCHAR, date_achat, montant, produit]
    FROM raw_achats
)
SELECT
    table_name, key_value, count(*) AS nb_rows, count(DISTINCT content) AS nb_versions,
    min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM keyed
GROUP BY ALL
HAVING count(*) > 1
