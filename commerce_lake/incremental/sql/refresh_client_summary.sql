SELECT * FROM client_summary_after_feeds
