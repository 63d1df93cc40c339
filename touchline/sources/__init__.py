"""Readers and writers for table folders, API responses, the warehouse, CSV and JDBC."""
