"""Column rules used by the cleaners.

Every rule takes and returns a ``Column`` built only from Spark built-ins, so it
runs inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Well-formed email address, matched against the whole value.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"

# Fact dates (orders, payments, tickets, sessions): tried in this order, the first
# pattern that reads the whole text wins.
FACT_DATE_FORMATS = ("yyyy/MM/dd", "dd-MM-yyyy", "yyyy-MM-dd", "yyyyMMdd", "MM-dd-yyyy", "dd/MM/yyyy")

# Birth dates use only the first three fact formats.
BIRTH_DATE_FORMATS = ("yyyy/MM/dd", "dd-MM-yyyy", "yyyy-MM-dd")

# Earliest plausible birth date.
EARLIEST_BIRTH = _dt.date(1900, 1, 1)

# Default business "today" for checks that depend on the clock.
DEFAULT_AS_OF = _dt.date(2025, 1, 1)

# Free-text payment method spellings with a canonical label (matched lower-cased).
PAYMENT_METHOD_ALIASES = {"creditcard": "Credit Card", "debitcard": "Debit Card"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _whole(pattern: str) -> str:
    """Anchor a ``^...$`` pattern so ``$`` cannot match before a final newline."""
    body = pattern[1:] if pattern.startswith("^") else pattern
    body = body[:-1] if body.endswith("$") else body
    return "^(?:" + body + r")\z"


def parse_id(c: Column | str) -> Column:
    """Key text to bigint: surrounding spaces and leading zeros are ignored, anything
    else that is not all digits (or overflows) gives null."""
    s = F.trim(_col(c))
    return F.when(s.rlike(r"^[0-9]+\z"), s.try_cast("bigint"))


# Text shape of each date pattern letter run, for the cheap pre-check in parse_date.
_SHAPES = {"yyyy": r"\d{4}", "MM": r"\d{2}", "dd": r"\d{2}", "HH": r"\d{2}", "mm": r"\d{2}", "ss": r"\d{2}"}


def date_shape(fmt: str) -> str | None:
    """Full-match regex of the text a strict date pattern can accept, or None if unknown.

    Spark's parser accepts exactly zero-padded fields of these widths, so the
    regex never rejects a parsable value; it only skips the (slow, exception
    based) parse attempts that are bound to fail.
    """
    out, i = [], 0
    while i < len(fmt):
        for token, rx in _SHAPES.items():
            if fmt.startswith(token, i):
                out.append(rx)
                i += len(token)
                break
        else:
            if fmt[i].isalpha():
                return None
            out.append(re.escape(fmt[i]))
            i += 1
    return "^" + "".join(out) + r"\z"


def _read_date(c: Column, fmt: str) -> Column:
    """The date in a text of format ``fmt``, null if there is no such day.

    Year, month and day are put into ISO order, which Spark casts much faster than it parses a pattern,
    above all texts in which the month is no month.
    """
    shape = date_shape(fmt)
    if shape is None:
        return F.try_to_date(c, fmt)
    if sorted(re.findall("[A-Za-z]+", re.sub("(yyyy|MM|dd)", r"\1 ", fmt))) != ["MM", "dd", "yyyy"]:
        return F.when(c.rlike(shape), F.try_to_date(c, fmt))
    year, month, day = (F.substring(c, fmt.index(part) + 1, len(part)) for part in ("yyyy", "MM", "dd"))
    return F.when(c.rlike(shape) & (month <= F.lit("12")), F.concat_ws("-", year, month, day).try_cast("date"))


def parse_date(c: Column | str, formats=FACT_DATE_FORMATS) -> Column:
    """First format that reads the whole text as a real calendar date, else null."""
    c = _col(c)
    return F.coalesce(*[_read_date(c, f) for f in formats])


def parse_birth_date(c: Column | str, trim: bool = True) -> Column:
    c = _col(c)
    return parse_date(F.trim(c) if trim else c, BIRTH_DATE_FORMATS)


def clean_amount(c: Column | str) -> Column:
    """Decimal text to double; null, unreadable, NaN, infinite or negative gives 0.0."""
    # The cast also reads 12d, 12f and 0x1p3, which aren't decimal text.
    x = F.when(~_col(c).cast("string").rlike("[dDfFxX]"), _col(c)).try_cast("double")
    ok = x.isNotNull() & ~F.isnan(x) & (x > F.lit(0.0)) & (x < F.lit(float("inf")))
    return F.when(ok, x).otherwise(F.lit(0.0))


def title_case(c: Column | str) -> Column:
    """Each space-delimited word: first letter upper, rest lower; padding kept."""
    return F.initcap(_col(c))


def clean_name(c: Column | str) -> Column:
    """Trim, collapse whitespace runs to one space, then title case."""
    return F.initcap(F.regexp_replace(F.trim(_col(c)), r"\s+", " "))


def valid_email(c: Column | str) -> Column:
    """True when the value wholly matches the email pattern; null gives false."""
    return F.coalesce(_col(c).rlike(_whole(EMAIL_PATTERN)), F.lit(False))


def gender_strict(c: Column | str) -> Column:
    """Trim and upper-case; F/FEMALE -> Female, M/MALE -> Male, else Unknown."""
    g = F.upper(F.trim(_col(c)))
    return (
        F.when(g.isin("F", "FEMALE"), F.lit("Female"))
        .when(g.isin("M", "MALE"), F.lit("Male"))
        .otherwise(F.lit("Unknown"))
    )


def gender_lenient(c: Column | str) -> Column:
    """Exactly F/f -> Female, M/m -> Male, null -> Unknown, anything else title-cased."""
    g = _col(c)
    return (
        F.when(g.isNull(), F.lit("Unknown"))
        .when(g.isin("F", "f"), F.lit("Female"))
        .when(g.isin("M", "m"), F.lit("Male"))
        .otherwise(F.initcap(g))
    )


def map_aliases(c: Column | str, mapping: dict[str, str] = PAYMENT_METHOD_ALIASES) -> Column:
    """Lower-cased text found in ``mapping`` takes its label; others are title-cased."""
    c = _col(c)
    if not mapping:
        return F.initcap(c)
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, F.lower(c)), F.initcap(c))


def replace_sentinel(c: Column | str, tokens=("na",), label: str = "Unknown") -> Column:
    """Text equal (in any case, untrimmed) to a sentinel token becomes ``label``."""
    c = _col(c)
    return F.when(F.lower(c).isin(*tokens), F.lit(label)).otherwise(c)


def fill_label(c: Column | str, default: str) -> Column:
    return F.coalesce(_col(c), F.lit(default))


def parse_sequence(c: Column | str) -> Column:
    """Change-feed sequence text to a UTC timestamp.

    Accepts ``yyyy-MM-dd`` optionally followed by a space or ``T`` and
    ``HH:mm:ss``; any other text, or an impossible date or time, gives null.
    The zone is written into the parsed text so the session zone plays no part.
    """
    s = _col(c)
    norm = (
        F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.concat(s, F.lit(" 00:00:00")))
        .when(s.rlike(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"), F.regexp_replace(s, "T", " "))
    )
    return F.try_to_timestamp(F.concat(norm, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))


def utc_day(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def date_lit(d: _dt.date | str) -> Column:
    if isinstance(d, str):
        d = _dt.date.fromisoformat(d)
    return F.lit(d)


def plausible_birth(c: Column | str, as_of: _dt.date | str = DEFAULT_AS_OF) -> Column:
    """Null, or a date from 1900-01-01 to ``as_of`` inclusive."""
    c = _col(c)
    return c.isNull() | c.between(F.lit(EARLIEST_BIRTH), date_lit(as_of))


def null_safe_differs(left: list[Column], right: list[Column]) -> Column:
    """True when any pair differs, treating two nulls as equal and null vs value as a change."""
    out = F.lit(False)
    for a, b in zip(left, right):
        out = out | ~a.eqNullSafe(b)
    return out
