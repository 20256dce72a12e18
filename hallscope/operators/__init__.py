"""Joins, filters, aggregates, windows, rankings and keyword rules."""
