"""Readers and writers for dumps, rule lists, name dictionaries, uploads and Parquet tables.

Writers fail if the output path already exists. Use ``versions`` for output that needs to be replaced.
"""
