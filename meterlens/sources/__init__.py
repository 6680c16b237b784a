"""Readers: stored tables, raw CSV lines and the bulk loader."""
