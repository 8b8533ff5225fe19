"""Column expressions for the text forms.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors; no row passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: space, tab, LF, CR and form feed. Every other character,
# vertical tab and no-break space included, belongs to a token.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# A decimal integer with an optional sign, ASCII digits only.
SIGNED_DECIMAL = r"^[+-]?[0-9]+$"
# A decimal integer without sign, ASCII digits only.
UNSIGNED_DECIMAL = r"^[0-9]+$"

LONG_MIN = -(2**63)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(text: Column | str) -> Column:
    """Maximal runs of non-separator characters; null text gives null, empty text ``[]``."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)


def parse_id(token: Column | str) -> Column:
    """The token as a signed 64-bit id, or null when it is not one.

    ``+5`` and ``007`` read as 5 and 7; decimals, dashes, non-ASCII digits and
    values beyond 64 bits give null.
    """
    t = _col(token)
    return F.when(t.rlike(SIGNED_DECIMAL), t.try_cast("long"))


def parse_positive_id(token: Column | str) -> Column:
    """An unsigned decimal token with a value above 0, else null."""
    t = _col(token)
    v = t.try_cast("long")
    return F.when(t.rlike(UNSIGNED_DECIMAL) & (v > 0), v)


def parse_nonzero_id(token: Column | str) -> Column:
    """A signed decimal token whose value is nonzero and can be negated, else null."""
    v = parse_id(token)
    return F.when((v != 0) & (v != F.lit(LONG_MIN)), v)


def signed_ids(followers: Column | str, followees: Column | str) -> Column:
    """Followers as they are, then followees negated: the signed index encoding."""
    return F.concat(_col(followers), F.transform(_col(followees), lambda x: -x))


def format_rec(candidate_id: Column | str, n_common: Column | str) -> Column:
    """``id(count)``, both in plain decimal."""
    return F.format_string("%d(%d)", _col(candidate_id), _col(n_common))


def format_list(items: Column | str) -> Column:
    """Every item followed by one space, the last included; an empty or null list gives ``""``."""
    return F.coalesce(
        F.array_join(F.transform(_col(items), lambda x: F.concat(x.cast("string"), F.lit(" "))), ""),
        F.lit(""),
    )
