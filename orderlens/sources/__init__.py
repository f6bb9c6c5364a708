"""Readers for the stored tables, the delivered files and JDBC databases."""
