"""Text normalization as native Column expressions.

Id cells, headers and footnotes are folded to lower-case ASCII before they are
compared. The folding follows the ICU transform ``Latin-ASCII; Lower``. Spark has
no built-in transliterator, but its JVM ships ICU4J, so the character table is
generated once per process from ICU itself and then applied with ``translate``
(one-to-one characters) and a map lookup (characters that expand to several).
Everything stays inside Catalyst expressions; no Python runs per row.
"""

from __future__ import annotations

import functools
import json
import unicodedata

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# White space trimmed from cells: space, tab, newline, carriage return, form feed, vertical tab.
WHITESPACE = " \t\n\r\f\x0b"

# Characters that clean_footnote keeps besides letters, digits and spaces.
FOOTNOTE_KEEP = ";/*().,#%:-"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Trim leading and trailing white space (Spark's ``trim`` only removes spaces)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_blank(c) -> Column:
    """NULL, or only white space."""
    c = _col(c)
    return c.isNull() | (trim_ws(c) == F.lit(""))


def blank_to_null(c) -> Column:
    """Blank text becomes NULL; other text is kept verbatim."""
    c = _col(c)
    return F.when(~is_blank(c), c)


def is_ascii(c) -> Column:
    """True when every character is ASCII (one byte per character in UTF-8)."""
    c = _col(c)
    return F.length(c) == F.octet_length(c)


@functools.lru_cache(maxsize=1)
def _icu_table() -> tuple[dict[str, str], dict[str, str]] | None:
    """Per-character output of ICU ``Latin-ASCII; Lower`` for the BMP, from the JVM."""
    spark = SparkSession.getActiveSession()
    jvm = getattr(spark, "_jvm", None) if spark is not None else None
    if jvm is None:
        return None
    try:
        translit = jvm.com.ibm.icu.text.Transliterator.getInstance("Latin-ASCII; Lower")
    except Exception:
        return None
    chars = [chr(c) for c in range(0x80, 0x10000) if not 0xD800 <= c < 0xE000]
    out = translit.transliterate("\n".join(chars)).split("\n")
    if len(out) != len(chars):
        return None
    return _split_table(zip(chars, out))


def _fallback_table() -> tuple[dict[str, str], dict[str, str]]:
    """Approximation used without a JVM: compatibility decomposition minus marks."""
    # Letters that do not decompose under NFKD, with their ICU Latin-ASCII output.
    extra = {
        "ß": "ss", "ẞ": "ss", "Æ": "ae", "æ": "ae", "Œ": "oe", "œ": "oe",
        "Ø": "o", "ø": "o", "Ł": "l", "ł": "l", "Đ": "d", "đ": "d",
        "Ð": "d", "ð": "d", "Þ": "th", "þ": "th", "ı": "i", "Ħ": "h", "ħ": "h",
    }
    pairs = []
    for code in range(0x80, 0x10000):
        if 0xD800 <= code < 0xE000:
            continue
        ch = chr(code)
        if ch in extra:
            pairs.append((ch, extra[ch]))
            continue
        dec = unicodedata.normalize("NFKD", ch)
        stripped = "".join(x for x in dec if not unicodedata.combining(x)).lower()
        pairs.append((ch, stripped))
    return _split_table(pairs)


def _split_table(pairs) -> tuple[dict[str, str], dict[str, str]]:
    single: dict[str, str] = {}
    multi: dict[str, str] = {}
    for ch, out in pairs:
        if out == ch or (out and not any(ord(x) < 128 for x in out)):
            continue
        if len(out) == 1:
            single[ch] = out
        else:
            multi[ch] = out
    return single, multi


@functools.lru_cache(maxsize=1)
def transliteration_table() -> tuple[dict[str, str], dict[str, str]]:
    """(one-to-one map, one-to-many map) of non-ASCII characters."""
    return _icu_table() or _fallback_table()


def latin_ascii_lower(c) -> Column:
    """Fold Latin letters to ASCII and lower-case, as ICU ``Latin-ASCII; Lower``.

    ASCII text takes the fast path (``lower`` only). Combining marks after a Latin
    letter or a digit are dropped, as ICU does for decomposed accents.
    """
    c = _col(c)
    single, multi = transliteration_table()
    src = "".join(single)
    dst = "".join(single[k] for k in single)
    folded = F.translate(F.regexp_replace(c, r"(?<=[\p{IsLatin}0-9])\p{M}+", ""), src, dst)
    if multi:
        # One map literal (constant-folded), not hundreds of create_map children.
        expand = F.from_json(F.lit(json.dumps(multi, ensure_ascii=False)), "map<string,string>")
        multi_class = "[" + "".join("\\x{%04X}" % ord(ch) for ch in multi) + "]"
        folded = F.when(
            folded.rlike(multi_class),
            F.array_join(
                F.transform(F.split(folded, ""), lambda ch: F.coalesce(expand[ch], ch)), ""
            ),
        ).otherwise(folded)
    return F.lower(F.when(is_ascii(c), c).otherwise(folded))


def normalize_text(c) -> Column:
    """Lower-case ASCII; each run of characters other than a-z and 0-9 becomes one
    space; trimmed. NULL stays NULL, and text with nothing Latin left becomes ''."""
    folded = latin_ascii_lower(c)
    return F.btrim(F.regexp_replace(folded, "[^a-z0-9]+", " "), F.lit(" "))


def clean_footnote(c) -> Column:
    """Like normalize_text, but spaces and ``; / * ( ) . , # % : -`` are kept and
    inner runs of spaces are not collapsed; outer spaces are trimmed."""
    folded = latin_ascii_lower(c)
    keep = "[^a-z0-9 " + "".join("\\" + ch for ch in FOOTNOTE_KEEP) + "]+"
    return F.btrim(F.regexp_replace(folded, keep, " "), F.lit(" "))


def normalize_header(c) -> Column:
    """Header repair: trim, close up white space around '/' and '-', fold to
    lower-case ASCII, turn other character runs into one '_', strip outer '_'."""
    s = trim_ws(c)
    s = F.regexp_replace(s, r"\s*([/-])\s*", "$1")
    s = latin_ascii_lower(s)
    s = F.regexp_replace(s, "[^a-z0-9/-]+", "_")
    s = F.regexp_replace(s, "_+", "_")
    return F.regexp_replace(s, "^_+|_+$", "")


def slugify(c) -> Column:
    """File-safe slug: normalize_text with spaces as '_'; NULL or '' gives 'unknown'."""
    slug = F.replace(normalize_text(c), F.lit(" "), F.lit("_"))
    return F.coalesce(F.nullif(slug, F.lit("")), F.lit("unknown"))
