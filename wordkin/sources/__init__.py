"""Readers and writers for line-delimited files, archives, topics and the table store."""
