"""Cleaning of scraped text fields into typed values.

Scraped fields arrive as display text: prices with no-break and thin spaces,
currency signs and comma decimals, ratings such as ``4,8`` or ``n/a``, review
counts in brackets.  Each cleaner here is a Column expression, so cleaning a
billion rows stays inside generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space: Java's \s alone is ASCII only.
_WS_EDGES = r"(?U)^\s+|\s+$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Strip Unicode white space (NBSP, thin spaces, newlines) at both ends."""
    return F.regexp_replace(_c(col), _WS_EDGES, "")


def price_from_text(col: Column | str) -> Column:
    """All ASCII digits of the text joined into one integer; 0 when there are none.

    ``10 999 ₽`` -> 10999, ``1 299,50`` -> 129950, ``100 м²`` -> 100 (the
    superscript two is not a digit here).  NULL text stays NULL; a number too
    long for bigint is NULL instead of failing the job.
    """
    digits = F.regexp_replace(_c(col), "[^0-9]", "")
    return F.when(digits == "", F.lit(0).cast("bigint")).otherwise(digits.try_cast("bigint"))


def discount_from_text(col: Column | str) -> Column:
    """Keep only ASCII digits and ASCII minus: ``-43%`` -> ``-43``, ``−43%`` -> ``43``."""
    return F.regexp_replace(_c(col), "[^0-9-]", "")


# A number as Python's float() accepts it after stripping white space.
_FLOAT_TEXT = r"(?U)^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _strict_double(text: Column) -> Column:
    return F.when(text.rlike(_FLOAT_TEXT), F.trim(text).try_cast("double"))


def rating_from_text(col: Column | str, dialect: str) -> Column:
    """Parse a rating as one site does.

    * ``dns``: comma to dot, strict number, else NULL.
    * ``citilink``: drop spaces, comma to dot, strict number, else 0.0.
    * ``wildberries``: first ``\\d+\\.?\\d*`` run, else 0.0 (so ``4,8`` reads 4.0).
    * ``ozon``: strict number; empty text is 0.0; other text is NULL, which
      the ozon keep rule turns into a rejected card.
    """
    text = _c(col)
    if dialect == "dns":
        return _strict_double(F.translate(text, ",", "."))
    if dialect == "citilink":
        cleaned = F.translate(F.regexp_replace(text, "(?U)\\s", ""), ",", ".")
        return F.coalesce(_strict_double(cleaned), F.lit(0.0))
    if dialect == "wildberries":
        run = F.regexp_extract(text, "([0-9]+\\.?[0-9]*)", 1)
        return F.coalesce(F.when(run != "", run.try_cast("double")), F.lit(0.0))
    if dialect == "ozon":
        return F.when(F.coalesce(text, F.lit("")) == "", F.lit(0.0)).otherwise(_strict_double(text))
    raise ValueError(f"unknown rating dialect {dialect!r}")


def first_number(col: Column | str) -> Column:
    """First maximal run of decimal digits as an integer, else NULL.

    ``(27)`` -> 27, ``1 113 оценок`` -> 1, ``нет`` -> NULL.
    """
    run = F.regexp_extract(_c(col), "([0-9]+)", 1)
    return F.when(run != "", run.try_cast("bigint"))


def image_url(candidates: list[Column], srcset: Column | None = None,
              fix_scheme: bool = True) -> Column:
    """First non-empty attribute value; from a ``srcset`` its first URL.

    A protocol-relative ``//host/x.jpg`` gains ``https:`` when ``fix_scheme``.
    Returns NULL when nothing is present.
    """
    values = [F.nullif(c, F.lit("")) for c in candidates]
    if srcset is not None:
        first = F.regexp_extract(strip_ws(srcset), r"^([^\s,]+)", 1)
        values.append(F.nullif(first, F.lit("")))
    url = F.coalesce(*values)
    if fix_scheme:
        url = F.when(url.startswith("//"), F.concat(F.lit("https:"), url)).otherwise(url)
    return url


# Metro station of an avito location text.  The pattern fires on any "м", so
# "Москва, Физтех" yields "осква"; it is kept as listings were always reported.
METRO_PATTERN = r"(?U)[мМ]\.?\s*([^,]+)"


def metro_from_location(col: Column | str, pattern: str = METRO_PATTERN) -> Column:
    """Stripped group 1 of the metro pattern, '' when absent or no match."""
    found = F.regexp_extract(F.coalesce(_c(col), F.lit("")), pattern, 1)
    return strip_ws(found)
