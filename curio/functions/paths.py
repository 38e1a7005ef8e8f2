"""File-name, URL and slug expressions used across curation and file work.

All are plain Spark SQL expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from curio.functions import vocabulary as V
from curio.functions.text import WS, nfkd, nfkd_all

# Last extension of a path's final segment: a dot that is not the first
# character of the segment, followed by characters other than '.' and '/';
# trailing slashes are ignored. Anything after the dot (a query string, say)
# stays part of it.
_SUFFIX_RE = r"[^/](\.[^./]+)/*$"

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*://"


def suffix_of(path: Column) -> Column:
    """Lower-cased last extension with its dot, '' when none; null stays ''."""
    return F.lower(F.coalesce(F.regexp_extract(path, _SUFFIX_RE, 1), F.lit("")))


def asset_suffix(name: Column, url: Column) -> Column:
    """Suffix of the file name, or of the unparsed URL when the name is empty."""
    target = F.when(F.coalesce(name, F.lit("")) == "", url).otherwise(name)
    return suffix_of(target)


def asset_class(suffix: Column) -> Column:
    """analysis_data, primary_data or additional_data by suffix."""
    return (
        F.when(suffix.isin(*V.ANALYSIS_SUFFIXES), F.lit(V.ANALYSIS_DATA))
        .when(suffix.isin(*V.PRIMARY_SUFFIXES), F.lit(V.PRIMARY_DATA))
        .otherwise(F.lit(V.ADDITIONAL_DATA))
    )


def url_host(url: Column) -> Column:
    """Lower-cased host of a URL without user info or port; '' without an authority."""
    authority = F.regexp_extract(url, _SCHEME + r"([^/?#]*)", 1)
    no_user = F.regexp_replace(authority, r"^.*@", "")
    host = F.regexp_replace(no_user, r":[0-9]*$", "")
    return F.lower(host)


def url_path(url: Column) -> Column:
    """Path component of a URL, without scheme, authority, query or fragment."""
    return F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)", 1)


def last_segment(path: Column) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def slugify(text: Column) -> Column:
    """Trim, lower-case, keep ASCII letters, digits, hyphens and whitespace,
    whitespace runs to '-', hyphens trimmed from both ends."""
    t = F.regexp_replace(text, "^" + WS + "+|" + WS + "+$", "")
    t = F.lower(t)
    t = F.regexp_replace(t, r"(?U)[^a-z0-9\-\s]", "")
    t = F.regexp_replace(t, WS + "+", "-")
    return F.regexp_replace(t, r"^-+|-+$", "")


def safe_filename(name: Column, fallback: str = "file") -> Column:
    """NFKD, then every character other than a letter, digit, '_', '.' or '-'
    to '_', '_' runs collapsed and trimmed; empty gives the fallback."""
    decomposed = F.coalesce(nfkd(F.when(name.rlike(r"[\x{80}-\x{10FFFF}]"), name)), name)
    return sanitize_decomposed(decomposed, name, fallback)


def safe_filenames(names: Column, fallback: str = "file") -> Column:
    """`safe_filename` over an array of names, one Python call per array."""
    has_wide = F.exists(names, lambda n: F.coalesce(n.rlike(r"[\x{80}-\x{10FFFF}]"), F.lit(False)))
    decomposed = F.coalesce(nfkd_all(F.when(has_wide, names)), names)
    return F.zip_with(names, decomposed, lambda n, d: sanitize_decomposed(d, n, fallback))


def sanitize_decomposed(decomposed: Column, name: Column, fallback: str = "file") -> Column:
    """The JVM part of `safe_filename`, given the NFKD form of `name`."""
    t = F.regexp_replace(decomposed, r"[^\p{L}\p{N}_.\-]", "_")
    t = F.regexp_replace(t, r"__+", "_")
    t = F.regexp_replace(t, r"^_+|_+$", "")
    return F.when(name.isNull(), F.lit(None).cast("string")).otherwise(
        F.when(t == "", F.lit(fallback)).otherwise(t)
    )


def contains_any(col: Column, needles: Iterable[str]) -> Column:
    """True when any needle is a case-sensitive substring of col."""
    out = F.lit(False)
    for needle in needles:
        out = out | col.contains(needle)
    return out


def has_dotdot_segment(path: Column) -> Column:
    """True when a '/'-separated segment is exactly '..'."""
    return path.rlike(r"(^|/)\.\.(/|$)")
