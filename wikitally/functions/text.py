"""String expressions over titles, bodies and wiki text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wikitally.functions import _col

ColumnOrName = Column | str


def decode_title(col: ColumnOrName) -> Column:
    """UTF-8 bytes to text; each maximal invalid byte run becomes one U+FFFD. Never fails."""
    return F.make_valid_utf8(_col(col).cast("string"))


def display_title(col: ColumnOrName) -> Column:
    """Stored title to display form: every underscore becomes a space, nothing else changes."""
    return F.translate(_col(col), "_", " ")


def title_key(col: ColumnOrName) -> Column:
    """What differently written forms of a title share: underscores, case, composed accents and white space aside."""
    lowered = F.lower(display_title(col))
    composed = F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), lowered, F.lit(False))
    plain = F.when(lowered.rlike(r"[^\x00-\x7F]"), composed).otherwise(lowered)
    return F.regexp_replace(F.regexp_replace(plain, r"(?U)\s+", " "), "^ | $", "")


def body_length(col: ColumnOrName) -> Column:
    """Length in Unicode code points (not bytes), as a bigint."""
    return F.char_length(_col(col)).cast("bigint")


def render_context(title: ColumnOrName, body: ColumnOrName, news: ColumnOrName) -> Column:
    """The text a model reads: title, body and the recent news titles, one per line."""
    return F.concat(_col(title), F.lit("\n\n"), _col(body), F.lit("\n\n# Recent News:\n"),
                    F.array_join(_col(news), "\n"))
