"""Readers and writers for wire messages, the keyed store, the road file, tables and published results."""
