"""Reusable DataFrame operators: history, ordering and quality checks."""

from starforge.operators.history import (
    change_feed,
    change_periods,
    close_validity_intervals,
    dedup_latest,
)
from starforge.operators.ordering import assign_dense_key, global_rank, ordered_counts, rank_within
from starforge.operators.quality import (
    distinct_values,
    duplicate_keys,
    find_orphans,
    untrimmed_rows,
)

__all__ = [
    "assign_dense_key", "change_feed", "change_periods",
    "close_validity_intervals", "dedup_latest", "distinct_values", "duplicate_keys",
    "find_orphans", "global_rank", "ordered_counts", "rank_within", "untrimmed_rows",
]
