WITH checked AS (
    SELECT DISTINCT
        request_id,
        route,
        coalesce(page, 1)::BIGINT AS page_no,
        coalesce(page_size, 20) AS size,
        coalesce(top_n, if(route = '/clients/top', 10, 5)) AS top,
        CASE
            WHEN route = '/clients/{id}'
                THEN (SELECT g.status FROM get_client g WHERE g.request_id = r.request_id)
            WHEN route = '/clients' THEN if(page_no >= 1 AND size BETWEEN 1 AND 100, 200, 422)
            WHEN route = '/clients/top' THEN if(top BETWEEN 1 AND 50, 200, 422)
            WHEN route = '/products/top' THEN if(top BETWEEN 1 AND 20, 200, 422)
            WHEN route IN ('/products', '/sales/monthly', '/sales/by-country', '/kpis') THEN 200
            ELSE 404
        END AS status,
        CASE
            WHEN route = '/clients' AND r.pays <> ''
                THEN (SELECT count(*) FROM client_summary c WHERE c.pays = r.pays)
            WHEN route IN ('/clients', '/clients/top') THEN (SELECT count(*) FROM client_summary)
            WHEN route LIKE '/products%' THEN (SELECT count(*) FROM product_analytics)
            WHEN route = '/sales/monthly' THEN (SELECT count(*) FROM monthly_sales)
            WHEN route = '/sales/by-country' THEN (SELECT count(*) FROM country_analytics)
            ELSE 1
        END AS matching
    FROM api_requests r
)
SELECT
    request_id, route, status,
    if(status = 200, matching, NULL) AS total,
    CASE
        WHEN status <> 200 THEN NULL
        WHEN route = '/clients' THEN greatest(0, least(size, matching - (page_no - 1) * size))
        WHEN route LIKE '%/top' THEN least(top, matching)
        ELSE matching
    END AS nb_returned
FROM checked
