"""Date expressions: dates read from file names and from sheet cells.

All of them are native Column expressions (no Python on executors). ANSI mode
is on by default, so every parse goes through ``try_to_date`` and returns
null instead of failing the task. Spark accepts year 0000, calendar dates do
not, so year zero is nulled explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _no_year_zero(d: Column) -> Column:
    return F.when(F.year(d) >= 1, d)


def make_date_or_null(year: Column, month: Column, day: Column) -> Column:
    """Date from digit strings (or numbers); null when not a real calendar day."""
    s = F.concat_ws("-", F.lpad(year.cast("string"), 4, "0"),
                    F.lpad(month.cast("string"), 2, "0"),
                    F.lpad(day.cast("string"), 2, "0"))
    return _no_year_zero(F.try_to_date(s, "yyyy-MM-dd"))


def century_year(yy: Column) -> Column:
    """Two-digit year the way C/Python ``%y`` reads it: 69-99 -> 19xx, 00-68 -> 20xx."""
    n = yy.cast("int")
    return F.when(n >= 69, n + 1900).otherwise(n + 2000)


# Year-first date anywhere in a name: 4 digits, 2 digits, 2 digits, each
# separated by '-', '.' or '_'.
YMD_IN_NAME = r"([0-9]{4})[-._]([0-9]{2})[-._]([0-9]{2})"


def ymd_shape(name: ColumnOrName) -> Column:
    """True when the name carries a year-month-day digit group at all."""
    return _col(name).rlike(YMD_IN_NAME)


def ymd_name_date(name: ColumnOrName) -> Column:
    """Leftmost year-first date in the name; null if none or not a real date."""
    n = _col(name)
    return F.when(
        n.rlike(YMD_IN_NAME),
        make_date_or_null(F.regexp_extract(n, YMD_IN_NAME, 1),
                          F.regexp_extract(n, YMD_IN_NAME, 2),
                          F.regexp_extract(n, YMD_IN_NAME, 3)))


# The first ten characters of a report name as year-month-day.
NAME_PREFIX_DATE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"


def name_prefix_date(file_name: ColumnOrName) -> Column:
    """Date from the first 10 characters of a file name (``y-M-d``), else null."""
    head = F.substring(_col(file_name), 1, 10)
    return F.when(
        head.rlike(NAME_PREFIX_DATE),
        make_date_or_null(F.regexp_extract(head, NAME_PREFIX_DATE, 1),
                          F.regexp_extract(head, NAME_PREFIX_DATE, 2),
                          F.regexp_extract(head, NAME_PREFIX_DATE, 3)))


# Day-first patterns of messy report names, in the order they are tried.
# Separator s is one of '-', '.', '_'; the day has two digits, the month one
# or two:  DD s M s YY,  DD s M s YYYY,  DDM s YYYY,  DD s MYYYY.
DMY_PATTERNS = (
    r"([0-9]{2})[-._]([0-9]{1,2})[-._]([0-9]{2})",
    r"([0-9]{2})[-._]([0-9]{1,2})[-._]([0-9]{4})",
    r"([0-9]{2})([0-9]{1,2})[-._]([0-9]{4})",
    r"([0-9]{2})[-._]([0-9]{1,2})([0-9]{4})",
)


def _dmy_reading(n: Column, pattern: str, two_digit_year: bool) -> Column:
    d = F.regexp_extract(n, pattern, 1)
    m = F.regexp_extract(n, pattern, 2)
    y = F.regexp_extract(n, pattern, 3)
    year = century_year(y) if two_digit_year else y
    return F.when(n.rlike(pattern), make_date_or_null(year, m, d))


def dmy_name_date(name: ColumnOrName) -> Column:
    """Day-first date of a messy name.

    Each pattern is tried at its leftmost match only; a later pattern that
    gives a real date overrides the earlier ones, and an impossible date
    leaves the earlier result standing. So ``29-02-2023`` reads as
    2020-02-29 (only the two-digit-year reading is real) and a year-first
    ``2021-03-05`` inside a name reads as 2005-03-21.
    """
    n = _col(name)
    readings = [_dmy_reading(n, p, i == 0) for i, p in enumerate(DMY_PATTERNS)]
    return F.coalesce(*reversed(readings))


# Text forms accepted for a report date typed into a cell, tried in order:
# ISO first, then month-first, then day-first, then day-month name-year.
CELL_DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy", "M-d-yyyy", "M.d.yyyy",
                     "d/M/yyyy", "d-M-yyyy", "d.M.yyyy", "d-MMM-yyyy")
# A time of day after the date, as spreadsheets write it.
TIME_OF_DAY = r"[\sT]+[0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(\s*[AaPp][Mm])?$"


def text_date(text: ColumnOrName) -> Column:
    """Date typed as text, by the fixed format list; null when unreadable. A time of day after it is ignored."""
    t = F.regexp_replace(F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", ""), TIME_OF_DAY, "")
    return _no_year_zero(F.coalesce(*[F.try_to_date(t, f) for f in CELL_DATE_FORMATS]))


def cell_date(text: ColumnOrName, ts: ColumnOrName) -> Column:
    """Day of a date cell, else the cell's text read as a date."""
    return F.coalesce(_no_year_zero(F.to_date(_col(ts))), text_date(text))


# The names these readings go by in the archive jobs.
parse_dmy_date = dmy_name_date
parse_ymd_date = ymd_name_date
parse_cell_date = cell_date
