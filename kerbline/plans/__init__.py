"""Skew-resistant query patterns for data where one key holds a large share of the rows."""
