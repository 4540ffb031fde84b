"""Entity resolution: find accounts of the same person that deduplication by id misses."""
