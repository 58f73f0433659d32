"""Column-level helpers: text forms, hashes, null-safe comparison, top-1 per key."""

from chronofold.functions.columns import (
    any_differs,
    as_text,
    count_if,
    desc_all,
    differs,
    salt_hot_keys,
    sha256_of,
    top_one,
    utc_date,
)

__all__ = [
    "any_differs", "as_text", "count_if", "desc_all", "differs", "salt_hot_keys", "sha256_of", "top_one",
    "utc_date",
]
