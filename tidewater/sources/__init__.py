"""Scans and sinks: tables, text, delimited files, topics, lakes and JDBC."""
