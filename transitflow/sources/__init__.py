"""Readers and writers for feed archives, the feed inventory and file listings."""
