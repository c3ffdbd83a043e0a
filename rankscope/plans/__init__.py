"""Whole jobs and reports: each takes a session and a folder of tables."""
