"""Batch jobs that keep tables and published results up to date."""
