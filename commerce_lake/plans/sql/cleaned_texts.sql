-- Every raw text that is no missing marker, stripped and title-cased.
SELECT
    raw,
    regexp_replace(raw, '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g')
        AS stripped,
    coalesce(array_to_string(list_transform(
        regexp_extract_all(stripped, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
        lambda run: upper(run[1]) || lower(run[2:])
    ), ''), '') AS titled
FROM (
    SELECT unnest([nom, email, pays]) AS raw FROM raw_clients
    UNION SELECT unnest([nom, email, pays]) FROM feed_clients
    UNION SELECT produit FROM raw_achats
    UNION SELECT produit FROM feed_achats
)
WHERE raw NOT IN (SELECT marker FROM missing_markers)
