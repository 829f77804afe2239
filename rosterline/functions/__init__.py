"""Column-level functions: username rules and their building blocks."""

from rosterline.functions.text import (
    FOLD_FROM_15,
    FOLD_FROM_24,
    FOLD_TO_15,
    FOLD_TO_24,
    collapse_unicode_whitespace,
    collapse_whitespace,
    fold_accents,
    fold_accents_lower_first,
    join_name_parts,
    lowercase,
    make_username,
    make_username_lower_first,
    trimmed_length,
)

__all__ = [
    "FOLD_FROM_15",
    "FOLD_FROM_24",
    "FOLD_TO_15",
    "FOLD_TO_24",
    "collapse_unicode_whitespace",
    "collapse_whitespace",
    "fold_accents",
    "fold_accents_lower_first",
    "join_name_parts",
    "lowercase",
    "make_username",
    "make_username_lower_first",
    "trimmed_length",
]
