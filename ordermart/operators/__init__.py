"""Table operators: cleaning, keyed merges, lookups and data checks."""

from ordermart.operators.cleaning import fill_defaults, require_keys
from ordermart.operators.dedupe import latest_by_key, upsert_scd1
from ordermart.operators.lookup import lookup
from ordermart.operators.merge import merge_totals

__all__ = [
    "fill_defaults",
    "latest_by_key",
    "lookup",
    "merge_totals",
    "require_keys",
    "upsert_scd1",
]
