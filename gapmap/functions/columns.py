"""Column expressions that type and clean raw export text.

Every function here takes and returns a Spark `Column`, so the cleaning runs
inside whole-stage code generation with no Python in the row path.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that the export uses for a missing value; matched exactly, with
# no trimming and case as written.
NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>",
    "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# The four booking outcomes that count as unmet demand, in code order.
UNMET_STATUSES = ("CANCELLED_BY_DRIVER", "CANCELLED_BY_PASSENGER", "NO_DRIVER_AVAILABLE", "NO_TAKER")

# Display data of the unmet-demand outcomes: code, short label, long label, colour.
STATUS_DISPLAY = (
    ("CANCELLED_BY_DRIVER", "Cancelled By Driver", "Cancelled by Driver", "#EF4444"),
    ("CANCELLED_BY_PASSENGER", "Cancelled By Pax", "Cancelled by Pax", "#F97316"),
    ("NO_DRIVER_AVAILABLE", "No Driver", "No Driver Available", "#F59E0B"),
    ("NO_TAKER", "No Taker", "No Taker", "#3B82F6"),
)

# ISO weekday names, 1 = Monday .. 7 = Sunday.
DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# Text shown in place of a status when there is none.
NO_VALUE = "—"

# Optional sign, digits with an optional fraction (or a point and digits),
# optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Longitude integer parts accepted after the packed latitude.
DEFAULT_LNG_PREFIXES = ("100", "101")

# Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def missing_to_null(c: Column) -> Column:
    """Null for the export's missing-value words, the value otherwise."""
    c = c.cast("string")  # a Parquet export may hold typed columns
    return F.when(~c.isin(*NULL_TOKENS), c)


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (no-break space too)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def clean_text(c: Column) -> Column:
    """Missing-value words to null, then strip."""
    return strip_space(missing_to_null(c))


def location_pattern(lng_prefixes: Iterable[str] = DEFAULT_LNG_PREFIXES) -> str:
    alts = "|".join(sorted(lng_prefixes))
    return rf"^([0-9]+\.[0-9]+)((?:{alts})\.[0-9]+)$"


def split_location(c: Column, lng_prefixes: Iterable[str] = DEFAULT_LNG_PREFIXES) -> tuple[Column, Column]:
    """Latitude and longitude packed back to back, e.g. '3.1579101.7116'.

    The longitude starts with one of `lng_prefixes` and a point, which makes
    the split unique.  Anything else (signs, separators, one point, foreign
    digits, extra text) gives two nulls.
    """
    pat = location_pattern(lng_prefixes)
    s = clean_text(c)
    # regexp_extract gives '' when the text does not match
    lat = F.nullif(F.regexp_extract(s, pat, 1), F.lit("")).try_cast("double")
    lng = F.nullif(F.regexp_extract(s, pat, 2), F.lit("")).try_cast("double")
    return lat, lng


def number_value(s: Column) -> Column:
    """The value of already cleaned text that is a plain decimal number, else null.

    Infinite values (a huge exponent) are kept here; `finite` drops them.
    """
    return F.when(s.rlike(PLAIN_NUMBER), s.try_cast("double"))


def exact_value(s: Column) -> Column:
    """Like `number_value`, but exact over the whole bigint range; null far beyond it."""
    return F.when(s.rlike(PLAIN_NUMBER), s.try_cast("decimal(38,18)"))


def finite(d: Column) -> Column:
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def plain_number(c: Column) -> Column:
    """The finite value of raw text that is a plain decimal number, else null."""
    return finite(number_value(clean_text(c)))


def truncated(d: Column, default: int) -> Column:
    """A number truncated toward zero; `default` for null or out of range."""
    return F.coalesce(d.try_cast("bigint"), F.lit(default).cast("bigint"))


def whole_number(c: Column, default: int) -> Column:
    """Plain numbers truncated toward zero; `default` for anything else."""
    return truncated(exact_value(clean_text(c)), default)


def weekday_name(d: Column) -> Column:
    """Name of an ISO weekday number (a finite double); other numbers give Monday."""
    n = F.when((d >= 1) & (d < 8), d.cast("int"))
    names = F.array(*[F.lit(x) for x in DAY_NAMES])
    return F.when(d.isNotNull(), F.coalesce(F.try_element_at(names, n), F.lit("Monday")))


def capitalised(s: Column) -> Column:
    """First character upper case, the rest lower case."""
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(s.substr(F.lit(2), F.length(s))))


def weekday_from_number(c: Column) -> Column:
    """ISO weekday numbers to names; other numbers to Monday; text to null."""
    return weekday_name(plain_number(c))


def weekday_from_text(c: Column) -> Column:
    """Strip, then upper-case the first character and lower-case the rest."""
    return capitalised(clean_text(c))


def status_code(c: Column) -> Column:
    return clean_text(c)


def is_unmet(status: Column) -> Column:
    return F.coalesce(status.isin(*UNMET_STATUSES), F.lit(False))


def _literal_map(pairs) -> Column:
    return F.create_map(*[F.lit(x) for kv in pairs for x in kv])


def long_label(status: Column) -> Column:
    """Long display label; unknown codes show as themselves."""
    m = _literal_map((code, long) for code, _short, long, _colour in STATUS_DISPLAY)
    return F.coalesce(F.try_element_at(m, status), status)


def short_label(status: Column) -> Column:
    m = _literal_map((code, short) for code, short, _long, _colour in STATUS_DISPLAY)
    return F.try_element_at(m, status)


def status_colour(status: Column) -> Column:
    m = _literal_map((code, colour) for code, _short, _long, colour in STATUS_DISPLAY)
    return F.try_element_at(m, status)


def thousands_label(c: Column) -> Column:
    """Integer with a comma every three digits, e.g. 1234567 -> '1,234,567'."""
    return F.format_number(c, 0)


def share_pct(part: Column, whole: Column) -> Column:
    """part / whole * 100 rounded to one decimal, ties to even; null when whole is 0."""
    return F.rint(F.try_divide(part, whole) * 100 * 10) / 10


# Colour stops of the density ramp: (position, red, green, blue).
DENSITY_STOPS = ((0.0, 59, 130, 246), (0.33, 16, 185, 129), (0.66, 245, 158, 11), (1.0, 239, 68, 68))


def density_colour(norm: Column) -> Column:
    """'#rrggbb' by linear interpolation along the density ramp.

    The value is clamped to [0, 1]; a value on a stop uses the lower
    segment, and channels are truncated.
    """
    t = F.least(F.greatest(norm, F.lit(0.0)), F.lit(1.0))
    expr = None
    for (p0, r0, g0, b0), (p1, r1, g1, b1) in zip(DENSITY_STOPS, DENSITY_STOPS[1:]):
        u = (t - F.lit(p0)) / F.lit(p1 - p0)
        chans = [
            (F.lit(float(a)) + (F.lit(float(b)) - F.lit(float(a))) * u).cast("int")
            for a, b in ((r0, r1), (g0, g1), (b0, b1))
        ]
        rgb = F.format_string("#%02x%02x%02x", *chans)
        expr = F.when(t <= F.lit(p1), rgb) if expr is None else expr.when(t <= F.lit(p1), rgb)
    return expr


def fill_opacity(norm: Column) -> Column:
    return F.greatest(F.lit(0.08), norm * 0.65)
