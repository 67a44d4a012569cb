"""Batch jobs that write output: loads, merges, erasure and study reports."""
