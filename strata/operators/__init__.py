"""Reusable DataFrame operators: history, keys, relations, ranking."""

from strata.operators.history import keep_latest, newest_first_rank, next_start_minus_day
from strata.operators.ranking import top_n, top_ranked
from strata.operators.relations import fanout, key_violations, orphans
from strata.operators.surrogate import (
    bucket_of,
    date_string_proxy,
    quantile_bounds,
    string_proxy,
    with_gapless_key,
    with_gapless_key_sorted,
)

__all__ = [
    "bucket_of",
    "date_string_proxy",
    "fanout",
    "keep_latest",
    "key_violations",
    "newest_first_rank",
    "next_start_minus_day",
    "orphans",
    "quantile_bounds",
    "string_proxy",
    "top_n",
    "top_ranked",
    "with_gapless_key",
    "with_gapless_key_sorted",
]
