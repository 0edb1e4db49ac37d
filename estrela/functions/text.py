"""Text helpers that stay inside the JVM (no Python UDFs).

- ``title_case``: a word starts after any character that is not a letter or digit, so ``PUC-MG`` becomes
  ``Puc-Mg``. Spark's ``initcap`` alone only splits on spaces and would give ``Puc-mg``.
- ``slugify``: file-safe resource names.
- ``fold_name``: the comparison form of a person's name (spacing, accents and case folded).
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character that is not a letter or digit, directly followed by one: a word starts after it.
WORD_START_AFTER = r"([^\p{L}\p{Nd}])(?=[\p{L}\p{Nd}])"
# Marks an inserted word break; removed again after ``initcap``.
BREAK_MARK = "\u0000 "

# Fallback slug when nothing usable is left of a resource's name and id.
DEFAULT_SLUG = "recurso"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@lru_cache(maxsize=1)
def _titlecase_letters() -> tuple[str, str]:
    """Title-case letters (such as U+01C5) and their single-character upper-case forms."""
    source, target = [], []
    for cp in range(0x80, 0x10000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Lt" and len(ch.upper()) == 1:
            source.append(ch)
            target.append(ch.upper())
    return "".join(source), "".join(target)


def title_case(c: Column | str) -> Column:
    """Upper-case the first character of each letter-digit run and lower-case the rest of it.

    Characters outside letter-digit runs are returned unchanged. Null stays null. A word break (a
    space after a mark character) is inserted wherever a run starts after another character, so
    Spark's ``initcap``, which starts words after spaces only, starts them after any such character;
    the inserted breaks are then removed. Everything stays in generated code.
    """
    marked = F.regexp_replace(_col(c), WORD_START_AFTER, "$1" + BREAK_MARK)
    titled = F.replace(F.initcap(marked), F.lit(BREAK_MARK), F.lit(""))
    source, target = _titlecase_letters()
    return F.translate(titled, source, target)


def slugify(c: Column | str, default: str = DEFAULT_SLUG) -> Column:
    """Trim, lower-case, turn each run outside ``[a-z0-9_-]`` into one ``-``, collapse and strip hyphens.

    An empty result becomes ``default``. Accented letters are outside ``a-z`` and so become hyphens.
    """
    s = F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")
    s = F.lower(s)
    s = F.regexp_replace(s, r"[^a-z0-9_-]+", "-")
    s = F.regexp_replace(s, r"-{2,}", "-")
    s = F.regexp_replace(s, r"^-+|-+$", "")
    return F.coalesce(F.nullif(s, F.lit("")), F.lit(default))


def first_non_empty(*cols: Column | str, default: str | None = None) -> Column:
    """First argument that is neither null nor ``''``; ``default`` when all are missing."""
    parts = [F.nullif(_col(c), F.lit("")) for c in cols]
    if default is not None:
        parts.append(F.lit(default))
    return F.coalesce(*parts)


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Precomposed characters mapped to their base character.

    The table is derived from the Unicode database: a character is listed when its canonical
    decomposition (NFD), with combining marks removed, is one character other than itself.
    """
    source, target = [], []
    for cp in range(0x80, 0x10000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(x for x in decomposed if not unicodedata.category(x).startswith("M"))
        if len(base) == 1 and base != ch:
            source.append(ch)
            target.append(base)
    return "".join(source), "".join(target)


def strip_accents(c: Column | str) -> Column:
    """Remove accents as NFD followed by dropping combining marks would."""
    source, target = _accent_table()
    without_marks = F.regexp_replace(_col(c), r"\p{M}+", "")
    return F.translate(without_marks, source, target)


def fold_name(c: Column | str) -> Column:
    """Comparison form of a name: trimmed, white-space runs collapsed, accents removed, lower-cased.

    Null, ``''`` and blank names give null, so they drop out of counts of distinct names.
    """
    s = F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")
    s = F.regexp_replace(s, r"(?U)\s+", " ")
    s = F.lower(strip_accents(s))
    return F.nullif(s, F.lit(""))
