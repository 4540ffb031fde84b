"""Batch jobs that write the lake's layers, publish them and report on their output."""
