"""Readers and writers: raw tables, stored histories, sentiment files and reports."""
