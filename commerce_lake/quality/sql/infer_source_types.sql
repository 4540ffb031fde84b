WITH cells AS (
    SELECT dataset, file_no, unnest(names) AS column_name, unnest(fields) AS text
    FROM parsed_source_lines
    WHERE status = 'ok'
)
SELECT
    dataset, file_no, column_name,
    count(*) FILTER (text NOT IN (SELECT marker FROM missing_markers)) AS nb_values,
    count(TRY_CAST(text AS BIGINT)) FILTER (regexp_full_match(text, ' *[+-]?\d+ *')) AS nb_integers,
    count(*) FILTER (regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'))
        AS nb_numbers,
    CASE nb_values
        WHEN 0 THEN 'empty' WHEN nb_integers THEN 'integer' WHEN nb_numbers THEN 'number'
        ELSE 'text'
    END AS inferred_type,
    NOT (column_name IN ('id_client', 'id_achat') AND inferred_type IN ('number', 'text'))
        AND NOT (column_name = 'montant' AND inferred_type = 'text') AS as_expected
FROM cells
GROUP BY dataset, file_no, column_name
