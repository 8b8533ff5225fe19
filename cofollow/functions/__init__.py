"""Column expressions shared by the jobs: tokenizing, id parsing and list rendering."""

from cofollow.functions.text import (
    TOKEN_PATTERN,
    format_list,
    format_rec,
    parse_id,
    parse_nonzero_id,
    parse_positive_id,
    signed_ids,
    tokenize,
)

__all__ = [
    "TOKEN_PATTERN",
    "format_list",
    "format_rec",
    "parse_id",
    "parse_nonzero_id",
    "parse_positive_id",
    "signed_ids",
    "tokenize",
]
