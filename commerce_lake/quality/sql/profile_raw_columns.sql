WITH layouts (table_name, names) AS (
    VALUES ('clients', ['id_client', 'nom', 'email', 'date_inscription', 'pays']),
        ('achats', ['id_achat', 'id_client', 'date_achat', 'montant', 'produit'])
), records (table_name, texts) AS (
    SELECT 'clients', [id_client::VARCHAR, nom, email, date_inscription, pays] FROM raw_clients
    UNION ALL
    SELECT 'achats', [id_achat::VARCHAR, id_client::VARCHAR, date_achat, montant, produit]
    FROM raw_achats
), counts AS (
    SELECT
        table_name, column_name,
        if(text IN (SELECT marker FROM missing_markers), NULL, text) AS value,
        count(*) AS copies
    FROM (
        SELECT table_name, unnest(names) AS column_name, unnest(texts) AS text
        FROM records JOIN layouts USING (table_name)
    )
    GROUP BY table_name, column_name, text
)
SELECT
    table_name, column_name,
    coalesce(sum(copies), 0)::BIGINT AS nb_rows,
    coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT AS nb_missing,
    count(value) AS nb_distinct,
    max(length(value))::INT AS max_length,
    first(value ORDER BY copies DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(copies) FILTER (value IS NOT NULL), 0) AS top_count
FROM (SELECT table_name, unnest(names) AS column_name FROM layouts)
LEFT JOIN counts USING (table_name, column_name)
GROUP BY ALL
