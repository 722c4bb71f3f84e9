"""Readers for tables and CSV directories, and storage for job output."""
