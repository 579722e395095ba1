"""Text column expressions: name casing, display names, name lists, requesters.

All are built from Spark's own functions so they run inside whole-stage codegen.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, Unicode-aware (tabs, newlines, no-break spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def capitalize_first(c: str | Column) -> Column:
    """First character upper case, every other character lower case; null stays null.

    Unlike ``initcap``, words after a space or hyphen are not capitalized.
    """
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substr(c, F.lit(2))))


def display_name(preferred: str | Column = "preferred_name", first: str | Column = "first_name") -> Column:
    """The name a learner is addressed by: preferred name, else first name, capitalized."""
    return capitalize_first(F.coalesce(_col(preferred), _col(first)))


def name_list(names: str | Column) -> Column:
    """Join names as 'A', 'A and B' or 'A, B, and C'; an empty or null array gives null."""
    arr = _col(names)
    n = F.size(arr)
    last = F.element_at(arr, -1)
    head = F.array_join(F.slice(arr, 1, F.greatest(n - 1, F.lit(1))), ", ")
    return (
        F.when(arr.isNull() | (n == 0), F.lit(None).cast("string"))
        .when(n == 1, last)
        .when(n == 2, F.concat(F.element_at(arr, 1), F.lit(" and "), last))
        .otherwise(F.concat(head, F.lit(", and "), last))
    )


def requester_name(text: str | Column) -> Column:
    """Text before the first '(' (all of it if none), without surrounding white space."""
    return F.regexp_replace(F.substring_index(_col(text), "(", 1), _EDGE_SPACE, "")


def dashes_if_null(c: str | Column) -> Column:
    """Render a value as text, showing a missing value as '---'."""
    return F.coalesce(_col(c).cast("string"), F.lit("---"))


def stable_index(key: Column, count: int) -> Column:
    """A number below ``count`` that depends on ``key`` alone: md5's first 8 hex digits, modulo ``count``."""
    head = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")
    return F.pmod(head, F.lit(count)).cast("bigint")


def pick(texts: Sequence[str], index: Column) -> Column:
    """The text at a zero-based ``index`` of a fixed list."""
    return F.element_at(F.array(*[F.lit(t) for t in texts]), (index + 1).cast("int"))


def spark_format(template: str) -> str:
    """Turn a ``{0} ... {1}`` template into a ``format_string`` pattern with numbered slots."""
    escaped = template.replace("%", "%%")
    return re.sub(r"\{(\d+)\}", lambda m: f"%{int(m.group(1)) + 1}$s", escaped)
