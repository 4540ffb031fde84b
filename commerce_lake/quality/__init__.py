"""Data quality: rejected rows, source profiling and anomaly detection on cleaned data."""
