SELECT * FROM silver_sales ANTI JOIN erasure_requests USING (id_client)
