"""Finding benchmark questions in documents, re-parameterised ones included.

Text is turned into a template: words in lower case, with numbers, names and units as typed slots. A
window of a template names each slot by its type and by where its value first stood in the window, so
"7 apples and 7 pears" and "9 apples and 9 pears" agree while "7 apples and 9 pears" differs: two
equal windows are consistent in their slots. Windows also agree if their words, numbers and names are
the same as they stand; those made of little but slots agree only then. Windows of documents meet those
of the benchmark in a hash join. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estrela.operators.joins import joined_small

WINDOW = 8
# A template with fewer words besides its slots fits any text, so such a window is matched as it stands.
LEAST_WORDS = 4
# Words of an item, about, that a document must hold to be dropped. Less stands in many clean documents.
LEAST_PASSAGE = 5
# Characters of scripts written without spaces: Thai, Lao, Burmese, Khmer, Japanese and Chinese. Each is a token, and
# two count as a word. The outer range settles all other letters at once.
UNSPACED = ("[\\u0E00-\\x{3FFFF}&&[\\u0E00-\\u0EFF\\u1000-\\u109F\\u1780-\\u17FF\\u3005-\\u3007\\u3041-\\u30FF"
            "\\u3400-\\u9FFF\\uF900-\\uFAFF\\x{20000}-\\x{3FFFF}]]")
UNITS = ["%", "€", "$", "£", "kg", "g", "mg", "km", "m", "cm", "mm", "mi", "ft", "in", "l", "ml", "s", "min", "h",
         "hours", "minutes", "seconds", "days", "weeks", "months", "years", "miles", "feet", "inches", "meters",
         "metres", "dollars", "euros", "cents", "pounds", "grams", "kilograms", "kilometers", "litres", "liters"]
# Marks put before names and units. They and the digits sort before ':', which words never do.
NAME_MARK, UNIT_MARK, SLOT_LIMIT = "\x01", "\x02", ":"


def _tokens(text: Column) -> Column:
    """Lower-case words and numbers of ``text``, names and units marked.

    A name is a capitalised word inside a sentence; a unit follows a number, with or without a space.
    A currency sign may also stand before its number. Text without spaces is cut at every character.
    """
    units = "|".join(u if u.isalpha() else f"\\Q{u}\\E" for u in sorted(UNITS, key=len, reverse=True))
    # The blank keeps "5kg" and "5 kg" alike.
    marked = F.regexp_replace(text, f"(?<=\\p{{Nd}}) ?({units})(?![\\p{{L}}\\p{{Nd}}])", f" {UNIT_MARK}$1")
    marked = F.regexp_replace(marked, "([$€£]) ?(?=\\p{Nd})", f" {UNIT_MARK}$1 ")
    marked = F.regexp_replace(marked, "(?<=[\\p{Ll},;] )(?=\\p{Lu}\\p{Ll})", NAME_MARK)
    marked = F.regexp_replace(marked, f"({UNSPACED})", " $1 ")
    words = F.split(F.lower(marked), f"[^\\p{{L}}\\p{{Nd}}%€$£{NAME_MARK}{UNIT_MARK}]+")
    return F.filter(words, lambda w: w != "")


def _is_slot(token: Column) -> Column:
    return (token < SLOT_LIMIT) & ~token.substr(1, 1).isin("%", "$")


def _template(window: Column) -> Column:
    """The window with each slot named by its type and the place where its value first stood."""
    kind = lambda t: F.when(t.startswith(NAME_MARK), "N").when(t.startswith(UNIT_MARK), "U").otherwise("D")
    return F.transform(window, lambda t: F.when(_is_slot(t), F.concat(kind(t), F.array_position(window, t))).otherwise(t))


def _as_it_stands(tokens: Column) -> Column:
    """The tokens without marks: whether a word is marked as a name depends on what stands before it."""
    return F.transform(tokens, lambda t: F.translate(t, NAME_MARK + UNIT_MARK, ""))


def _windows(tokens: Column, plain: Column, widths: list[int]) -> Column:
    """Hashes of all windows of ``widths`` tokens, as they stand (``plain``) and, in texts with slots, of their templates."""
    def of_width(of: Column, form, width: int) -> Column:
        starts = F.when(F.size(of) >= width, F.sequence(F.lit(1), F.size(of) - (width - 1))).otherwise(
            F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(form(F.slice(of, i, width))))

    def hashes(of: Column, form) -> Column:
        return F.concat(*[of_width(of, form, width) for width in widths])

    standing = hashes(plain, lambda window: window)
    # Naming slots costs more than hashing, and most texts have none.
    return F.when(F.exists(tokens, _is_slot), F.concat(standing, hashes(tokens, _template))).otherwise(standing)


def benchmark_windows(benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """``item_id``, ``place``, ``window``, ``width``, ``n_windows`` and ``token_words`` for every window of the benchmark.

    A ``place`` is a distinct window of the item, and ``window`` each hash by which it is found. An item shorter
    than ``width`` words is one window of its own length. ``token_words`` is what one of its tokens counts in words.
    """
    items = benchmark.select("item_id", _tokens(F.col("text")).alias("tokens")).where(F.size("tokens") > 0).withColumn(
        "width", F.least(F.size("tokens"), F.lit(width)))
    cut = items.select("item_id", "tokens", "width", F.explode(F.sequence(F.lit(1), F.size("tokens") - F.col("width") + 1)).alias("i")).select(
        "item_id", "width", F.slice("tokens", F.col("i"), F.col("width")).alias("t"))
    named = cut.select("item_id", "width", F.xxhash64(_as_it_stands(F.col("t"))).alias("standing"), F.when(
        F.size(F.filter("t", lambda t: ~_is_slot(t))) >= LEAST_WORDS, F.xxhash64(_template(F.col("t")))).alias("template"))
    kept = named.select("item_id", "width", F.coalesce("template", "standing").alias("place"), "standing").select(
        "item_id", "width", "place", F.explode(F.array("place", "standing")).alias("window")).distinct()
    unspaced = F.size(F.filter("tokens", lambda t: t.rlike(f"^{UNSPACED}")))
    words = items.groupBy("item_id").agg(F.min(1 - unspaced / F.size("tokens") / 2).alias("token_words"))
    return kept.join(kept.groupBy("item_id").agg(F.countDistinct("place").alias("n_windows")), "item_id").join(words, "item_id")


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", width: int = WINDOW) -> DataFrame:
    """One row per document and benchmark item that share a window.

    Columns: ``key``, ``item_id``, ``shared`` (distinct windows of the item found in the document), ``n_windows``
    (those of the item) and ``passage`` (about how many words of it these are). Null and empty texts match nothing. The benchmark is
    broadcast only if it is small enough; otherwise both sides are shuffled.
    """
    wanted = benchmark_windows(benchmark, width)
    widths = sorted(r["width"] for r in wanted.select("width").distinct().collect()) or [width]
    tokens = docs.select(F.col(key).alias(key), _tokens(F.col("text")).alias("tokens"))
    plain = F.when(F.exists("tokens", _is_slot), _as_it_stands(F.col("tokens"))).otherwise(F.col("tokens"))
    found = tokens.select(key, "tokens", plain.alias("plain")).select(
        key, F.explode(_windows(F.col("tokens"), F.col("plain"), widths)).alias("window"))
    passage = (F.countDistinct("place") + F.max("width") - 1) * F.min("token_words")
    return joined_small(found, wanted, "window").groupBy(key, "item_id").agg(
        F.countDistinct("place").alias("shared"), F.max("n_windows").alias("n_windows"), passage.alias("passage"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold a passage of the benchmark.

    A passage is a shared window of at least ``LEAST_PASSAGE`` words. Documents that only hold a shorter item, such as
    the answer "Yes", stay; ``find_leaks`` reports them. Documents are told apart by their text, so rows without an
    id and repeated ids are judged too.
    """
    keyed = docs.withColumn("__text_key", F.md5(F.col("text").cast("binary")))
    leaks = find_leaks(keyed.select("__text_key", "text"), benchmark, "__text_key", width).where(
        F.col("passage") >= LEAST_PASSAGE).select("__text_key").distinct()
    return keyed.join(leaks, "__text_key", "left_anti").select(*docs.columns)
