"""Serving layer: API and dashboard queries over the gold marts."""
