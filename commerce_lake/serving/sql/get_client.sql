SELECT DISTINCT
    request_id,
    CASE WHEN r.id_client IS NULL THEN 422 WHEN c.id_client IS NULL THEN 404 ELSE 200 END AS status,
    r.id_client,
    c.* EXCLUDE (id_client)
FROM api_requests r
LEFT JOIN client_answers c ON r.id_client = c.id_client
WHERE route = '/clients/{id}'
