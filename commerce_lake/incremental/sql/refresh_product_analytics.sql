SELECT * FROM product_analytics_after_feeds
