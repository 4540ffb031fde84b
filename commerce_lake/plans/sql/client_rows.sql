-- The export's client rows and then the feed's, cleaned. copy_no and from_end count an id's rows.
WITH arrivals AS (
    SELECT *, row_number() OVER (ORDER BY line_no NULLS LAST, received_at, feed_id) AS arrival_no
    FROM (SELECT * FROM raw_clients UNION ALL BY NAME SELECT * FROM feed_clients)
)
SELECT
    line_no,
    received_at,
    row_number() OVER (PARTITION BY id_client ORDER BY arrival_no) AS copy_no,
    row_number() OVER (PARTITION BY id_client ORDER BY arrival_no DESC) AS from_end,
    id_client,
    n.titled AS nom,
    lower(e.stripped) AS email,
    CASE WHEN regexp_full_match(date_inscription, '\d{4}-\d\d-\d\d')
        AND date_inscription[1:4] BETWEEN '1678' AND '2261'
        THEN TRY_CAST(date_inscription AS TIMESTAMP) END AS date_inscription,
    p.titled AS pays,
    coalesce(
        regexp_full_match(lower(e.stripped), '[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9.-]+'),
        false
    ) AS is_email_valid,
    TIMESTAMP '2025-03-01 12:00:00' AS processed_at
FROM arrivals
LEFT JOIN cleaned_texts n ON n.raw = arrivals.nom
LEFT JOIN cleaned_texts e ON e.raw = arrivals.email
LEFT JOIN cleaned_texts p ON p.raw = arrivals.pays
