"""Sources (Parquet offer, score and calendar tables) and ranking sinks."""

from grouprank.sources.offers import (
    distinct_offers,
    holiday_dates,
    model_scores,
    offers_by_session,
    read_table,
    scan_offers,
    scan_row_keys,
)

__all__ = [
    "distinct_offers",
    "holiday_dates",
    "model_scores",
    "offers_by_session",
    "read_table",
    "scan_offers",
    "scan_row_keys",
]
