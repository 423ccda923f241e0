"""Readers and writers: store tables, landed mail and pages, staging files."""
