"""Ready-made queries. Each takes a session and a folder of tables, and returns a DataFrame.

They never change that folder. A query that stands for a writing job runs it on a new warehouse in
shared scratch storage. The files in `sql/` state the same results independently in plain SQL.
"""
