"""Structured Streaming jobs: listing records, saved pages and vacancy
documents processed as they land, with progress kept in checkpoints so a
restart neither loses nor repeats input."""
