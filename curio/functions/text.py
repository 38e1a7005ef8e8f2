"""Text helpers: HTML cleaning, Latin folding and normalised matching text.

The regex steps are JVM expressions. Python runs only where Spark has no
built-in (HTML5 entity decoding, Unicode decomposition), as Arrow-batched
pandas UDFs that stay small per-value helpers.
"""

from __future__ import annotations

import html
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

# Letters that do not decompose under NFKD, with their ASCII spellings.
_LATIN_EXTRA = {
    "ß": "ss", "ẞ": "SS", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE", "ø": "o", "Ø": "O",
    "ł": "l", "Ł": "L", "đ": "d", "Đ": "D", "ð": "d", "Ð": "D", "þ": "th", "Þ": "Th",
    "ı": "i", "ħ": "h", "Ħ": "H", "ŋ": "ng", "Ŋ": "NG", "ĸ": "q", "ſ": "s",
}


def _fold_char(ch: str) -> str:
    if ch < "\x80":
        return ch
    extra = _LATIN_EXTRA.get(ch)
    if extra is not None:
        return extra
    decomposed = unicodedata.normalize("NFKD", ch)
    base = "".join(c for c in decomposed if not unicodedata.combining(c))
    if base and all(c < "\x80" for c in base):
        return base
    category = unicodedata.category(ch)
    if category[0] in "PSZC":
        return " "
    return ch


def fold_latin_value(text: str | None) -> str | None:
    """Decode HTML entities, then fold Latin letters with diacritics to ASCII."""
    if text is None:
        return None
    text = html.unescape(text)
    if text.isascii():
        return text
    return "".join(_fold_char(c) for c in text)


def nfkd_value(text: str | None) -> str | None:
    if text is None:
        return None
    return unicodedata.normalize("NFKD", text)


def unescape_value(text: str | None) -> str | None:
    if text is None:
        return None
    return html.unescape(text)


@pandas_udf(StringType())
def html_unescape(s: pd.Series) -> pd.Series:
    """HTML5 entity decoding (named and numeric), one pass."""
    return s.map(unescape_value, na_action="ignore")


@pandas_udf(StringType())
def nfkd(s: pd.Series) -> pd.Series:
    """Unicode compatibility decomposition (NFKD)."""
    return s.map(nfkd_value, na_action="ignore")


@pandas_udf(ArrayType(StringType()))
def nfkd_all(s: pd.Series) -> pd.Series:
    """NFKD of every string in an array (for use outside higher-order functions)."""
    return s.map(lambda arr: [nfkd_value(x) for x in arr], na_action="ignore")


@pandas_udf(StringType())
def fold_latin(s: pd.Series) -> pd.Series:
    """Entity decoding followed by Latin-to-ASCII folding."""
    return s.map(fold_latin_value, na_action="ignore")


# Unicode-aware whitespace for Java regexes (Java's plain \s misses no-break space).
WS = r"(?U)\s"


def collapse_ws(col: Column) -> Column:
    """Collapse every Unicode whitespace run to one space and trim both ends."""
    return F.regexp_replace(F.regexp_replace(col, WS + "+", " "), r"^ | $", "")


def clean_html(col: Column) -> Column:
    """Decode entities first, delete tags without a space, collapse whitespace; '' to null."""
    # Only values with an entity cross into Python; the rest pass as nulls.
    decoded = F.coalesce(html_unescape(F.when(col.contains("&"), col)), col)
    no_tags = F.regexp_replace(decoded, r"<[^>]*>", "")
    return F.nullif(collapse_ws(no_tags), F.lit(""))


def normalize_for_matching(col: Column) -> Column:
    """Lower-case matching text: entities decoded, Latin folded, words split.

    Steps in order: entities, Latin folding, '_' and '-' to space, a space at
    lower-to-upper boundaries, tags to space, other ASCII punctuation to space,
    whitespace collapsed and trimmed, lower case. Null gives ''.
    """
    folded = F.coalesce(fold_latin(F.when(col.rlike(r"[&\x{80}-\x{10FFFF}]"), col)), col)
    t = F.translate(folded, "_-", "  ")
    t = F.regexp_replace(t, r"(?<=[a-z])(?=[A-Z])", " ")
    t = F.regexp_replace(t, r"<[^>]+>", " ")
    t = F.regexp_replace(t, r"(?U)[^\p{L}\p{N}_\s]", " ")
    return F.coalesce(F.lower(collapse_ws(t)), F.lit(""))


def combined_text(title: Column, description: Column, keywords: Column) -> Column:
    """Title, description and keywords joined by spaces, nulls skipped."""
    kw = F.array_join(F.coalesce(keywords, F.array().cast("array<string>")), " ")
    parts = F.array_compact(F.array(title, description, F.nullif(kw, F.lit(""))))
    return F.array_join(parts, " ")
