"""Column expressions used by cleaning, the roll-up and the rules."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def center_name(code: Column | str, mapping: Mapping[str, str]) -> Column:
    """Name of a distribution center code after trimming spaces; NULL when unknown.

    Only space characters are trimmed; tabs and other characters stay part of the code.
    """
    lookup = F.create_map(*[F.lit(x) for x in itertools.chain.from_iterable(mapping.items())])
    return F.try_element_at(lookup, F.trim(_col(code)))


def contains_text(c: Column | str, fragment: str) -> Column:
    """Whether the lower-cased text contains ``fragment`` literally; NULL stays NULL."""
    return F.lower(_col(c)).contains(fragment)


def contains_any(c: Column | str, fragments: Iterable[str]) -> Column:
    """Whether the lower-cased text contains any of the literal ``fragments``."""
    low = F.lower(_col(c))
    result = None
    for fragment in fragments:
        test = low.contains(fragment)
        result = test if result is None else (result | test)
    return F.lit(False) if result is None else result


def strip_leading_separator(c: Column | str) -> Column:
    """Remove one leading comma; inner and trailing commas stay."""
    c = _col(c)
    return F.when(c.startswith(","), F.substr(c, F.lit(2))).otherwise(c)


def collapse_empty_slots(c: Column | str) -> Column:
    """Replace ',,' by ',' twice, left to right without overlap.

    A run of n commas becomes ceil(n/4) commas, so long runs stay partly uncollapsed.
    """
    return F.replace(F.replace(_col(c), F.lit(",,"), F.lit(",")), F.lit(",,"), F.lit(","))


# Ship-date texts that count as readable: shape, then a real calendar date and time.
_SHIP_DATE_SHAPES = (
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss", None),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?$", "yyyy-MM-dd'T'HH:mm:ss", "Z"),
    (r"^\d{2}/\d{2}/\d{4}$", "MM/dd/yyyy", None),
)


def is_readable_ship_date(c: Column | str) -> Column:
    """Whether a ship-date text has one of the accepted shapes and a real date and time."""
    c = _col(c)
    tests = []
    for pattern, fmt, strip_suffix in _SHIP_DATE_SHAPES:
        text = F.regexp_replace(c, "Z$", "") if strip_suffix else c
        parsed = F.try_to_timestamp(text, F.lit(fmt))
        tests.append(c.rlike(pattern) & parsed.isNotNull())
    result = tests[0]
    for t in tests[1:]:
        result = result | t
    return F.coalesce(result, F.lit(False))
