"""Expressions over file names, object keys and index lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wikitally.functions import _col

PAGEVIEW_PREFIX = "pageviews/"


def month_from_filename(name: Column | str) -> Column:
    """First day of the month named by the six digits after ``pageviews-``.

    A daily stamp ``YYYYMMDD`` collapses to its month; no stamp or an impossible
    month gives null.
    """
    stamp = F.regexp_extract(_col(name), r"pageviews-(\d{6})", 1)
    return F.when(stamp != "", F.try_to_date(stamp, "yyyyMM"))


def basename(path: Column | str) -> Column:
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def pageview_key(file_name: Column | str) -> Column:
    """Object key of a pageview file: its basename under ``pageviews/``."""
    return F.concat(F.lit(PAGEVIEW_PREFIX), basename(file_name))


def dump_key(file_name: Column | str) -> Column:
    """Object key of a dump file: its dash-separated parts without the second (the date).

    Names with fewer than three parts have no key (null).
    """
    name = _col(file_name)
    parts = F.split(name, "-")
    return F.when(F.size(parts) >= 3,
                  F.array_join(F.concat(F.slice(parts, 1, 1),
                                        F.slice(parts, 3, F.size(parts) - 2)), "-"))


def dump_stamp(file_name: Column | str) -> Column:
    """Second dash-separated part of a dump file name (its date), null when absent."""
    parts = F.split(_col(file_name), "-")
    return F.when(F.size(parts) >= 3, F.get(parts, 1))


def split_index_line(line: Column | str) -> Column:
    """Split at ``:`` from the left into at most four parts; the fourth keeps its colons."""
    return F.split(_col(line), ":", 4)


def digits_to_long(text: Column) -> Column:
    """A plain run of ASCII digits that fits a bigint, else null."""
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("bigint"))
