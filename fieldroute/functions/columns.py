"""Column expressions for ERP text, dates, money, coordinates and labels.

All are plain ``Column`` builders over ``pyspark.sql.functions`` so they stay
inside whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


# ---- text ---------------------------------------------------------------

def clean_text(c: ColumnOrName) -> Column:
    """Trimmed text, with null as ''."""
    return F.coalesce(F.trim(_c(c)), F.lit(""))


def is_blank(c: ColumnOrName) -> Column:
    """True for null, '' and all-blank text."""
    return clean_text(c) == ""


def single_quotes(c: ColumnOrName) -> Column:
    """Every double quote becomes a single quote, as the published snapshots store names."""
    return F.translate(_c(c), '"', "'")


def customer_key(customer_id: ColumnOrName = "customer_id", store_id: ColumnOrName = "store_id") -> Column:
    """The published customer key ``code_store``."""
    return F.concat_ws("_", _c(customer_id), _c(store_id))


def territory_slug(c: ColumnOrName) -> Column:
    """Territory in lower case with every white-space character removed; an identifier only."""
    return F.regexp_replace(F.lower(_c(c)), r"\s+", "")


def _accent_fold_table() -> tuple[str, str]:
    """Pairs (precomposed letter, base letter) for every BMP character whose canonical
    decomposition is one base character followed only by combining marks."""
    src, dst = [], []
    for code in range(0x00C0, 0x10000):
        ch = chr(code)
        parts = unicodedata.normalize("NFD", ch)
        if len(parts) > 1 and not unicodedata.category(parts[0]).startswith("M") \
                and all(unicodedata.category(p).startswith("M") for p in parts[1:]):
            src.append(ch)
            dst.append(parts[0])
    return "".join(src), "".join(dst)


_FOLD_FROM, _FOLD_TO = _accent_fold_table()


def strip_accents(c: ColumnOrName) -> Column:
    """Removes accents: precomposed letters become their base letter and stray combining
    marks are dropped, as a canonical decomposition followed by mark removal would."""
    return F.regexp_replace(F.translate(_c(c), _FOLD_FROM, _FOLD_TO), r"\p{M}+", "")


def territory_key(c: ColumnOrName) -> Column:
    """Accent- and case-folded territory: null as '', accents removed, upper-cased, then trimmed."""
    return F.trim(F.upper(strip_accents(F.coalesce(_c(c), F.lit("")))))


# ---- dates --------------------------------------------------------------

def erp_date(c: ColumnOrName) -> Column:
    """``yyyyMMdd`` text (already trimmed) to a date; anything else, including
    impossible days such as 20260231, is null."""
    col = _c(c)
    return F.when(col.rlike(r"^[0-9]{8}$"), F.try_to_date(col, "yyyyMMdd"))


def local_timestamp(value) -> Column:
    """A zone-free timestamp literal from a ``datetime`` or ISO text, the same in any session time zone."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def month_key(day: ColumnOrName) -> Column:
    """``yyyy-MM`` of a zone-free date."""
    return F.date_format(_c(day), "yyyy-MM")


# Portuguese weekday abbreviations, Monday to Friday, used on route-planner day labels.
WEEKDAY_LABELS = ("Seg", "Ter", "Qua", "Qui", "Sex")


def day_label(day: ColumnOrName) -> Column:
    """Planner label of a business day: weekday abbreviation, day of month, '/', two-digit month ('Seg 6/07')."""
    d = _c(day)
    names = F.array(*[F.lit(x) for x in WEEKDAY_LABELS])
    weekday = F.element_at(names, F.weekday(d) + 1)  # weekday(): Monday = 0
    return F.concat(weekday, F.lit(" "), F.dayofmonth(d).cast("string"), F.lit("/"), F.date_format(d, "MM"))


# ---- money and numbers --------------------------------------------------

MONTHS_IN_YEAR = 12


def monthly_average(total: ColumnOrName, scale: int = 2, precision: int = 14) -> Column:
    """``total / 12`` rounded half away from zero, as a decimal of the given shape."""
    return F.round(_c(total) / F.lit(MONTHS_IN_YEAR), scale).cast(f"decimal({precision},{scale})")


def number_or_zero(c: ColumnOrName, dtype: str) -> Column:
    """The value as ``dtype``, with null (or text that does not parse) as 0."""
    return F.coalesce(_c(c).try_cast(dtype), F.lit(0).cast(dtype))


def exact_mean(total: ColumnOrName, count: ColumnOrName, scale: int, precision: int) -> Column:
    """Decimal mean of integers rounded half away from zero (no double arithmetic)."""
    return F.round(_c(total).cast("decimal(20,0)") / _c(count).cast("decimal(20,0)"), scale) \
        .cast(f"decimal({precision},{scale})")


def count_few(c: ColumnOrName) -> Column:
    """Distinct values of a column that has few, such as months or catalog products.

    They are kept as a set. A second ``count_distinct`` in an aggregation would copy every row instead.
    """
    return F.size(F.collect_set(_c(c))).cast("long")


def round_half_up_long(x: ColumnOrName) -> Column:
    """Nearest integer with halves toward positive infinity: ``floor(x + 0.5)``."""
    return F.floor(_c(x) + F.lit(0.5)).cast("long")


def coordinate(c: ColumnOrName) -> Column:
    """Typed coordinate text to a double: trimmed, comma to dot; non-numbers are null."""
    text = F.translate(F.trim(_c(c)), ",", ".")
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), text.cast("double"))


def strict_coordinate(c: ColumnOrName) -> Column:
    """Coordinate text (trimmed, dot decimal only) to a double; 'NaN' stays NaN, other text is null."""
    text = F.trim(_c(c))
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), text.cast("double")) \
        .when(text.rlike(r"^[+-]?(NaN|nan)$"), F.lit(float("nan")))


def pt_br_grouping(n: ColumnOrName) -> Column:
    """Integer with dots between thousands groups ('1.234.567')."""
    return F.translate(F.format_number(_c(n).cast("long"), 0), ",", ".")


# ---- visit log cells ----------------------------------------------------

# Time formats a workbook cell may hold: day/month/year with hour and minute (one or two digits
# for day, month and hour, as dd/MM/yyyy HH:mm and d/M/yyyy H:mm), and year-month-day with seconds
# (yyyy-MM-dd HH:mm:ss). Spreadsheet day serials count days from 1899-12-30.
DAY_MONTH_YEAR = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$"
YEAR_MONTH_DAY = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
SPREADSHEET_EPOCH = "1899-12-30"
LAST_SERIAL = 2958465  # 9999-12-31, the last day a spreadsheet knows


def _parts(text: Column, pattern: str, order: tuple[int, ...]) -> Column:
    """A zone-free timestamp from the regex groups of ``pattern`` (year, month, day, hour, minute[, second])."""
    groups = [F.regexp_extract(text, pattern, i).cast("int") for i in order]
    if len(groups) == 5:
        groups.append(F.lit(0))
    made = F.try_make_timestamp_ntz(*groups[:5], groups[5].cast("decimal(8,6)"))
    return F.when(text.rlike(pattern), made)


def visit_time(c: ColumnOrName) -> Column:
    """A workbook time cell as a zone-free timestamp, or null when unparsable.

    Text is matched field by field and assembled without any time zone, so a clock
    change in the session's zone can neither shift nor reject a local time. Day
    serials are rounded to the nearest second.
    """
    text = F.trim(_c(c))
    dmy = _parts(text, DAY_MONTH_YEAR, (3, 2, 1, 4, 5))
    ymd = _parts(text, YEAR_MONTH_DAY, (1, 2, 3, 4, 5, 6))
    serial = F.when(text.rlike(r"^[0-9]+(\.[0-9]+)?$"), text.try_cast("decimal(20,9)"))
    serial = F.when(serial <= LAST_SERIAL, serial)
    seconds = F.round(serial * F.lit(86400), 0).cast("long")
    from_serial = F.timestamp_add("SECOND", seconds, F.lit(SPREADSHEET_EPOCH).cast("timestamp_ntz"))
    return F.coalesce(dmy, ymd, F.when(seconds.isNotNull(), from_serial))


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Fractional minutes from ``start`` to ``end`` (zone-free timestamps, no clock-change effects)."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)) / F.lit(60e6)


def whole_microseconds(minutes: ColumnOrName) -> Column:
    """Minutes as a long number of microseconds, which sums exactly in any order."""
    return F.round(_c(minutes) * F.lit(60e6), 0).cast("long")


def mean_minutes(microseconds: ColumnOrName, count: ColumnOrName) -> Column:
    """Mean of ``count`` durations with a total of ``microseconds``, in minutes rounded half to even."""
    total, size = _c(microseconds), _c(count) * F.lit(60_000_000)
    rest = F.pmod(total, size)
    whole = F.try_divide(total - rest, size).cast("long")
    up = (2 * rest > size) | ((2 * rest == size) & (F.pmod(whole, F.lit(2)) == 1))
    return (whole + up.cast("long")).cast("int")


def store_code(c: ColumnOrName) -> Column:
    """Store cell to a four-character code: trimmed; a value holding '.' is rounded half
    to even to an integer; then left-padded with zeros to 4 without ever truncating."""
    text = clean_text(c)
    as_integer = F.bround(text.try_cast("decimal(24,6)"), 0).cast("decimal(24,0)").cast("string")
    rounded = F.when(text.contains("."), F.coalesce(as_integer, text)).otherwise(text)
    return F.when(F.length(rounded) >= 4, rounded).otherwise(F.lpad(rounded, 4, "0"))
