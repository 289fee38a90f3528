"""Column expressions shared by operators: key hashes, finiteness, label rules."""

from sylvan.functions.hashing import key_hash, hash_below, TWO_POW_32
from sylvan.functions.numeric import is_finite, finite_or_null, is_missing
from sylvan.functions.labels import normalise_income, strip_white

__all__ = [
    "key_hash",
    "hash_below",
    "TWO_POW_32",
    "is_finite",
    "finite_or_null",
    "is_missing",
    "normalise_income",
    "strip_white",
]
