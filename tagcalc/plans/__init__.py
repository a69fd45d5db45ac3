"""Queries over a folder of tables and the jobs that write their results."""
