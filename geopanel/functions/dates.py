"""Date headers of wide feeds.

A wide feed names each day column after its date.  Two spellings occur:
``M/D/YY`` as in the published CSV files and ``d_M_D_YY`` in stored
tables, each also with a four-digit year.  Two-digit years are read as
20YY.  A header that has the shape of a date but names no real day (for
example ``d_2_30_24``) is rejected and reported, never guessed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from datetime import date

DATE_HEADER = re.compile(r"^(?:d_)?(\d{1,2})([_/])(\d{1,2})\2(\d{2}|\d{4})$")


def parse_date_header(name: str) -> tuple[bool, date | None]:
    """Return (looks like a date, parsed date or None)."""
    match = DATE_HEADER.match(name)
    if not match:
        return False, None
    month, _, day, year = match.groups()
    full_year = 2000 + int(year) if len(year) == 2 else int(year)
    try:
        return True, date(full_year, int(month), int(day))
    except ValueError:
        return True, None


@dataclass
class DateHeaders:
    """Day columns of one feed, in date order, and rejected headers."""

    columns: list[str] = field(default_factory=list)
    dates: list[date] = field(default_factory=list)
    bad: list[str] = field(default_factory=list)


def classify_headers(columns: list[str]) -> DateHeaders:
    """Split a header into valid day columns (sorted by date) and bad ones.

    When two headers name the same day, the first one in column order is
    kept and the other is reported as bad, so every day maps to one cell.
    """
    found: dict[date, str] = {}
    result = DateHeaders()
    for name in columns:
        looks, parsed = parse_date_header(name)
        if not looks:
            continue
        if parsed is None or parsed in found:
            result.bad.append(name)
        else:
            found[parsed] = name
    for day in sorted(found):
        result.columns.append(found[day])
        result.dates.append(day)
    return result
