"""Column expressions shared by the operators; all run inside the JVM."""

from labelscope.functions.columns import (
    binary_label,
    hash_bucket,
    key_hash,
    nan_to_null,
    round_significant,
    stack_columns,
)

__all__ = [
    "binary_label",
    "hash_bucket",
    "key_hash",
    "nan_to_null",
    "round_significant",
    "stack_columns",
]
