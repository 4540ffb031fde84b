"""Data sources and sinks: CSV exports, the lake, serving tables and scratch storage."""
