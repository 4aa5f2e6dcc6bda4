"""Readers and writers for input tables, published directories, CSV, databases and the collection server."""
