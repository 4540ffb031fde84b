-- Every data line of the archived CSV files, with its status and fields.
WITH lines AS (
    SELECT
        dataset, file_no, line_text,
        row_number() OVER in_file - 1 AS row_no,
        regexp_replace(first_value(line_text) OVER in_file, '^\x{feff}', '') AS header,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS cells
    FROM source_lines
    WHERE dataset IN ('clients', 'achats') AND NOT regexp_full_match(line_text, '[ \t]*')
    WINDOW in_file AS (PARTITION BY dataset, file_no ORDER BY line_no)
)
SELECT
    dataset, file_no, row_no,
    CASE
        WHEN header <> if(
            dataset = 'clients',
            'id_client,nom,email,date_inscription,pays',
            'id_achat,id_client,date_achat,montant,produit'
        ) THEN 'bad_header'
        WHEN len(cells) <= 5 AND array_to_string(cells, ',') = line_text THEN 'ok'
        ELSE 'malformed'
    END AS status,
    string_split(header, ',') AS names,
    CASE WHEN status = 'ok' THEN list_transform(
        cells, lambda cell: nullif(if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell), '')
    ) END AS fields
FROM lines
WHERE row_no > 0
