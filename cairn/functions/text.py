"""Text normalisation as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters, as one regex class that Java regex and RE2
# both read: tab, line feed, vertical tab, form feed, carriage return, space, next
# line, no-break space, ogham space mark, en quad through hair space, line
# separator, paragraph separator, narrow no-break space, medium mathematical
# space, ideographic space.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def normalize_text(c: Column) -> Column:
    """Trim Unicode white space, collapse inner runs to one space, lower-case; '' becomes null.

    Runs become spaces before the ends are trimmed, so one search of each value is enough.
    """
    return F.nullif(F.lower(F.trim(F.regexp_replace(c, f"{WHITESPACE_CLASS}+", " "))), F.lit(""))


def normalize_text_sql(col: str) -> str:
    """The same normalisation in DuckDB SQL."""
    ws = WHITESPACE_CLASS
    return (f"NULLIF(lower(regexp_replace(regexp_replace({col}, '^{ws}+|{ws}+$', '', 'g'), "
            f"'{ws}+', ' ', 'g')), '')")
