WITH outcomes (table_name, outcome) AS (
    SELECT 'clients', if(copy_no = 1, 'kept', 'duplicate')
    FROM client_rows WHERE line_no IS NOT NULL
    UNION ALL SELECT 'achats', reason FROM quarantine_purchases
    UNION ALL SELECT 'achats', 'kept' FROM clean_purchases
)
SELECT table_name, outcome, count(outcomes.outcome) AS nb_rows
FROM (
    VALUES ('clients', 'duplicate'), ('clients', 'kept'), ('achats', 'duplicate'),
        ('achats', 'bad_amount'), ('achats', 'orphan'), ('achats', 'kept')
) AS possible (table_name, outcome)
LEFT JOIN outcomes USING (table_name, outcome)
GROUP BY ALL
