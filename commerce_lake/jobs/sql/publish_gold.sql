SELECT
    collection,
    if(nb_documents > 0, 'loaded', 'empty') AS status,
    nb_documents AS documents_inserted,
    nb_documents AS documents_present,
    count(*) FILTER (nb_documents > 0) OVER () AS collections_loaded,
    (sum(nb_documents) OVER ())::BIGINT AS total_documents
FROM table_counts
