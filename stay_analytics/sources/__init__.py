"""Table readers and CSV export ingestion."""

from stay_analytics.sources.tables import (
    LISTING_COLUMNS,
    REVIEW_COLUMNS,
    read_listing_exports,
    read_listings,
    read_review_exports,
    read_reviews,
    read_table,
    table_path,
)

__all__ = [
    "LISTING_COLUMNS",
    "REVIEW_COLUMNS",
    "read_listing_exports",
    "read_listings",
    "read_review_exports",
    "read_reviews",
    "read_table",
    "table_path",
]
