"""URL and stored-HTML expressions, evaluated inside the JVM.

Links are taken from stored listing pages with regular expressions over the
markup (comments and script elements removed first), and resolved against the
page URL following RFC 3986 section 5.2, including dot-segment removal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidygrid.functions.dates import _col, ColumnOrName

_SCHEME = r"^([A-Za-z][A-Za-z0-9+.\-]*):"
_AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)"
_BASE_PATH = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)"
_QUERY = r"^[^?#]*(\?[^#]*)?"
_QUERY_AND_FRAGMENT = r"^[^?#]*(.*)$"
_PATH_ONLY = r"^([^?#]*)"

# HTML comments and script elements, whichever opens first; an unclosed one runs to the end.
HIDDEN_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script\s*>|\z)"
# One attribute of a tag: a name and, after '=', a double-, single- or unquoted value. A quote
# opens a value only right after '='. Possessive, so that long tags are matched in a loop and not by recursion.
ATTRIBUTE = r"""[^\s>/][^\s>/=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]++)?+)?+"""
ANCHOR_TAG = rf"""(?is)<a(?=[\s/>])(?:[\s/]++|{ATTRIBUTE})*+>"""
ATTRIBUTE_VALUE = r"""(?s)^[^=]*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(.*+))$"""


def attributes_of(tag: ColumnOrName) -> Column:
    """The attributes of an anchor tag, as written, in order."""
    return F.regexp_extract_all(F.substring(_col(tag), 3, 1 << 30), F.lit(ATTRIBUTE), F.lit(0))


def has_attribute(attributes: Column, name: str) -> Column:
    return F.exists(attributes, lambda a: a.rlike(rf"(?i)^{name}\s*+="))


def attribute_value(attributes: ColumnOrName, name: str) -> Column:
    """Value of the first attribute ``name``, '' for an empty value, null when absent."""
    own = F.get(F.filter(_col(attributes), lambda a: a.rlike(rf"(?i)^{name}\s*+=")), F.lit(0))
    return F.concat(*[F.regexp_extract(own, ATTRIBUTE_VALUE, i) for i in (1, 2, 3)])


def strip_comments_and_scripts(html: ColumnOrName) -> Column:
    return F.regexp_replace(_col(html), HIDDEN_MARKUP, " ")


def decode_amp(c: ColumnOrName) -> Column:
    return F.replace(_col(c), F.lit("&amp;"), F.lit("&"))


def remove_dot_segments(path: ColumnOrName) -> Column:
    """RFC 3986 5.2.4 for an absolute path, as an array fold over segments."""
    p = _col(path)
    segs = F.split(p, "/")
    tail = F.slice(segs, 2, F.greatest(F.size(segs) - 1, F.lit(0)))
    empty = F.array().cast("array<string>")

    def step(acc, s):
        return (F.when((s == "..") & (F.size(acc) > 0), F.slice(acc, 1, F.size(acc) - 1))
                .when((s == "..") | (s == "."), acc)
                .otherwise(F.concat(acc, F.array(s))))

    stack = F.aggregate(tail, empty, step)
    last = F.element_at(segs, -1)
    stack = F.when((last == "..") | (last == "."), F.concat(stack, F.array(F.lit("")))).otherwise(stack)
    cleaned = F.concat(F.lit("/"), F.array_join(stack, "/"))
    needs = p.startswith("/") & p.rlike(r"(^|/)\.\.?(/|$)")
    return F.when(needs, cleaned).otherwise(p)


def resolve_url(ref: ColumnOrName, base: ColumnOrName) -> Column:
    """Resolve reference ``ref`` against absolute URL ``base`` (RFC 3986 5.2.2)."""
    r = _col(ref)
    b = _col(base)
    b_scheme = F.regexp_extract(b, _SCHEME, 1)
    b_auth = F.regexp_extract(b, _AUTHORITY, 1)
    b_path = F.regexp_extract(b, _BASE_PATH, 1)
    b_query = F.regexp_extract(b, _QUERY, 1)
    r_path = F.regexp_extract(r, _PATH_ONLY, 1)
    r_rest = F.regexp_extract(r, _QUERY_AND_FRAGMENT, 1)
    origin = F.concat(b_scheme, F.lit("://"), b_auth)

    # Absolute reference: keep it, with its path cleaned.
    r_scheme = F.regexp_extract(r, _SCHEME, 1)
    after_scheme = F.substring(r, F.length(r_scheme) + 2, 1 << 30)
    abs_auth = F.regexp_extract(after_scheme, r"^(//[^/?#]*)", 1)
    abs_path = F.regexp_extract(F.substring(after_scheme, F.length(abs_auth) + 1, 1 << 30), _PATH_ONLY, 1)
    absolute = F.concat(r_scheme, F.lit(":"), abs_auth, remove_dot_segments(abs_path), r_rest)

    # Network-path reference: '//host/...'.
    net_auth = F.regexp_extract(r, r"^(//[^/?#]*)", 1)
    net_path = F.regexp_extract(F.substring(r, F.length(net_auth) + 1, 1 << 30), _PATH_ONLY, 1)
    network = F.concat(b_scheme, F.lit(":"), net_auth, remove_dot_segments(net_path), r_rest)

    # Same-document or query-only reference.
    same_path = F.when(r_rest.startswith("?"), F.concat(origin, b_path, r_rest)) \
        .otherwise(F.concat(origin, b_path, b_query, r_rest))

    # Relative path: merge with the base path's directory.
    base_dir = F.when(b_path == "", F.lit("/")).otherwise(F.regexp_extract(b_path, r"^(.*/)", 1))
    merged = F.concat(F.when(base_dir == "", F.lit("/")).otherwise(base_dir), r_path)
    relative = F.concat(origin, remove_dot_segments(merged), r_rest)
    rooted = F.concat(origin, remove_dot_segments(r_path), r_rest)

    return (F.when(r.rlike(_SCHEME), absolute)
            .when(r.startswith("//"), network)
            .when(r_path == "", same_path)
            .when(r_path.startswith("/"), rooted)
            .otherwise(relative))


def url_file_name(url: ColumnOrName) -> Column:
    """Last segment of the URL path, without query or fragment, not decoded."""
    u = _col(url)
    no_query = F.regexp_extract(u, _PATH_ONLY, 1)
    path = F.regexp_replace(no_query, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*", "")
    return F.substring_index(path, "/", -1)
