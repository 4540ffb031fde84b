SELECT id_client, nom, email, date_inscription, pays, is_email_valid, processed_at
FROM client_rows
WHERE line_no IS NOT NULL AND copy_no = 1
