SELECT * FROM clean_clients_after_feeds
