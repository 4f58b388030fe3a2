"""Inputs: raw feed tables and landed export files."""

from cardledger.sources.feeds import (
    COLLECTIONS,
    FEED_TABLES,
    attempt_summary,
    bronze_lines,
    invalid_attempt_keys,
    latest_valid_attempt,
    read_bronze,
    read_feed,
    with_line_checks,
)

__all__ = [
    "COLLECTIONS",
    "FEED_TABLES",
    "attempt_summary",
    "bronze_lines",
    "invalid_attempt_keys",
    "latest_valid_attempt",
    "read_bronze",
    "read_feed",
    "with_line_checks",
]
