"""Reusable table operators: version selection, upserts, partition publishing."""
