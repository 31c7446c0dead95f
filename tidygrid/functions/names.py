"""File-name rules of the report archive, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidygrid.functions.dates import _col, ColumnOrName


def file_name_of(path: ColumnOrName) -> Column:
    """Last '/'-separated part of a path."""
    return F.substring_index(_col(path), "/", -1)


def folder_of(path: ColumnOrName) -> Column:
    """A path up to and including its last '/'."""
    return F.regexp_extract(_col(path), r"^(.*/)", 1)


def zone_of(folder: ColumnOrName) -> Column:
    """Zone of a report folder ``.../<zone>/<listing>/``."""
    return F.element_at(F.split(_col(folder), "/"), -3)


def listing_of(folder: ColumnOrName) -> Column:
    """Listing kind (``daily``, ``monthly``) of a folder ``.../<zone>/<listing>/``."""
    return F.element_at(F.split(_col(folder), "/"), -2)


# Extension: from the last '.', unless that dot only belongs to leading dots
# (so '.DS_Store' has none, and 'x.' has '.').
_EXT = r"^\.*[^.].*(\.[^.]*)$"


def extension_of(name: ColumnOrName) -> Column:
    """Last extension including its dot, case kept; '' when there is none."""
    return F.regexp_extract(_col(name), _EXT, 1)


def stem_of(name: ColumnOrName) -> Column:
    """The name without its last extension."""
    n = _col(name)
    ext = extension_of(n)
    return F.substring(n, F.lit(1), F.length(n) - F.length(ext))


# Standard report name: the whole name is YYYY-MM-DD.ext (shape only).
CANONICAL_NAME = r"(?U)^[0-9]{4}-[0-9]{2}-[0-9]{2}\.\w+$"


def is_canonical_name(name: ColumnOrName) -> Column:
    return _col(name).rlike(CANONICAL_NAME)


# A numbered copy: the stem ends in "(digits)".
COPY_SUFFIX = r"\([0-9]+\)$"


def is_duplicate_copy(name: ColumnOrName) -> Column:
    return stem_of(name).rlike(COPY_SUFFIX)


def original_of_copy(name: ColumnOrName) -> Column:
    """Name of the original a numbered copy was made from: the '(digits)'
    suffix and one space before it removed, extension kept."""
    n = _col(name)
    return F.concat(F.regexp_replace(stem_of(n), r" ?\([0-9]+\)$", ""), extension_of(n))


# "daily" and "report" in any case, apart by any white space and underscores,
# with all white space, hyphens and underscores that follow.
REPORT_LABEL = r"(?iU)daily[\s_]*report[\s_-]*"
REPORT_LABEL_REPLACEMENT = "Daily_Report_"


def normalize_report_label(name: ColumnOrName) -> Column:
    return F.regexp_replace(_col(name), REPORT_LABEL, REPORT_LABEL_REPLACEMENT)


def canonical_file_name(date: ColumnOrName, name: ColumnOrName) -> Column:
    """ISO date followed by the original last extension, case kept."""
    return F.concat(F.date_format(_col(date), "yyyy-MM-dd"), extension_of(name))


def has_extension(name: ColumnOrName, exts) -> Column:
    """Case-sensitive test that the name ends in one of ``exts``."""
    n = _col(name)
    cond = F.lit(False)
    for e in exts:
        cond = cond | n.endswith(e)
    return cond


def strip_ws(c: ColumnOrName) -> Column:
    """Trim Unicode white space at both ends (``trim`` alone keeps tabs)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def clean_area_label(text: ColumnOrName) -> Column:
    """Area name of an 'area total' row: every 'area total' removed (any case)."""
    return strip_ws(F.regexp_replace(_col(text), r"(?i)area total", ""))


def match_key(name: ColumnOrName) -> Column:
    """Loose plant-name key: trimmed, inner white space collapsed, lower case."""
    return F.lower(F.regexp_replace(strip_ws(name), r"(?U)\s+", " "))


def contains_ci(c: ColumnOrName, token: str) -> Column:
    return F.lower(_col(c)).contains(token.lower())
