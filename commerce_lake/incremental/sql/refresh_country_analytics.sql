SELECT * FROM country_analytics_after_feeds
