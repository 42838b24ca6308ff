"""Column helpers: quoting, null-safe arithmetic and row-wise null counts."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def q(name: str) -> Column:
    """Reference a column whose name may hold dots, brackets or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def null_count(cols: list[str]) -> Column:
    """Number of null cells among ``cols`` in each row."""
    return reduce(lambda a, b: a + b, [q(c).isNull().cast("int") for c in cols], F.lit(0))


def any_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [q(c).isNull() for c in cols], F.lit(False))


def all_true(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def safe_div(num: Column, den: Column) -> Column:
    """Division that gives null for a zero or null denominator (ANSI safe)."""
    return F.try_divide(num, den)


def nan_to_null(c: Column) -> Column:
    """NaN and infinities become null so that they never pass a range check."""
    return F.when(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(None)).otherwise(c)


def clip_low(c: Column, low: float) -> Column:
    """``max(c, low)`` that keeps a null null (``greatest`` would not)."""
    return F.when(c.isNull(), F.lit(None)).otherwise(F.greatest(c, F.lit(low)))


def number_from_text(c: Column, decimal_comma: bool = False) -> Column:
    """Trim text, drop thousands separators (or turn a decimal comma into a
    point) and cast; anything unparsable becomes null."""
    text = F.trim(c.cast("string"))
    if decimal_comma:
        text = F.regexp_replace(text, ",", ".")
    else:
        text = F.regexp_replace(text, "[,\\s]", "")
    return text.try_cast("double")


def resolve_columns(available: list[str], wanted: dict[str, str]) -> dict[str, str]:
    """The column of ``available`` for each wanted name: the name itself, else the only
    column that its pattern matches.  A missing or ambiguous column is an error."""
    found = {}
    for name, pattern in wanted.items():
        matches = [name] if name in available else [c for c in available if re.search(pattern, c, re.IGNORECASE)]
        if len(matches) != 1:
            raise ValueError(f"no single column for {name}: {matches or available}")
        found[name] = matches[0]
    return found
