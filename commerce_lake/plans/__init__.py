"""Core query plans that clean bronze into silver and aggregate silver into the gold marts."""
