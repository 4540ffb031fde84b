SELECT * FROM clean_clients ANTI JOIN erasure_requests USING (id_client)
