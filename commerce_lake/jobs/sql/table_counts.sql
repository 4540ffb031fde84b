SELECT
    CASE table_name
        WHEN 'client_summary' THEN 'clients_summary'
        WHEN 'product_analytics' THEN 'products_analytics'
        ELSE table_name
    END AS collection,
    nb_rows AS nb_documents
FROM build_gold
