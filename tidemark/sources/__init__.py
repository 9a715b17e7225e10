"""Readers for topic records, typed event tables and JSON-lines folders."""
