SELECT
    raw.line_no, raw.id_achat, raw.id_client, raw.date_achat, raw.montant, raw.produit,
    CASE
        WHEN copy_no > 1 THEN 'duplicate'
        WHEN cleaned.montant IS NULL THEN 'bad_amount'
        WHEN c.processed_at IS NULL THEN 'orphan'
    END AS reason,
    if(copy_no > 1, min(raw.line_no) OVER (PARTITION BY raw.id_achat), NULL) AS first_line_no
FROM raw_achats raw
JOIN purchase_rows cleaned USING (line_no)
LEFT JOIN clean_clients c ON c.id_client IS NOT DISTINCT FROM raw.id_client
QUALIFY reason IS NOT NULL
