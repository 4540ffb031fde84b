"""Incremental updates of silver, gold and serving tables from the feeds, without a full rebuild."""
