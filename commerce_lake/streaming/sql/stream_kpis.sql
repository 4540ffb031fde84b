SELECT * FROM global_kpis_after_feeds
