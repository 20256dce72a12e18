"""Composite jobs: prepared facts, the daily report, extraction and quality checks."""
