SELECT * EXCLUDE (action), TIMESTAMP '2025-03-01 12:00:00' AS processed_at FROM upsert_clients
