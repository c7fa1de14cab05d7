"""Readers and writers: tables, file zones, topics, databases and the web."""
