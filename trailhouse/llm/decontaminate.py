"""Find benchmark questions in training documents, also with changed numbers and names.

Texts are reduced to templates: numbers, names and units become typed
placeholders. Windows of the benchmark, as written and as templates, are
hash-joined with windows of the documents. Each hit gives an alignment, along
which the whole question is compared: equal words and values count, and changed
values count when every value of the question is replaced by one and the same
value throughout. At least half of the needed words must be unchanged.
Alignments a few words apart count together, as edits inside a passage shift
what follows; phrases scattered over a document do not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailhouse.llm.tables import stored

#: Documents and questions are read in all windows, so any run of WINDOW_WORDS common words is a hit.
WINDOW_WORDS = 5
#: A question leaks with this many aligned words, or this share of a shorter one.
LEAK_WORDS, LEAK_SHARE = 13, 0.8
#: Words that edits may add to or take from a passage.
EDITED_WORDS = 10
#: Words of a document that are stored in one row while questions are compared with it.
BLOCK_WORDS = 256

#: Placeholders are digits: all digits of the text itself are replaced by them.
NUMBER, NAME, UNIT = "0", "1", "2"
UNITS = "km|cm|mm|m|kg|g|mg|lb|lbs|oz|l|ml|s|ms|min|h|hours?|minutes?|seconds?|days?|weeks?|years?|miles?|feet|inch(?:es)?|usd|eur|dollars?|euros?|percent"


def plain_words(text: str | Column) -> Column:
    """Lower-case words without punctuation; words of punctuation alone disappear."""
    letters = F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}\s]+", "")
    return F.filter(F.split(F.lower(letters), r"\s+"), lambda word: word != "")


def template_words(text: str) -> Column:
    """The same words with numbers, units after numbers and names inside sentences as placeholders."""
    numbers = F.regexp_replace(text, r"[0-9]+(?:[.,:/][0-9]+)*", NUMBER)
    units = F.regexp_replace(numbers, rf"(?i)({NUMBER} ?)(?:{UNITS})\b", f"$1{UNIT}")
    # The capital comes before the look behind it, so that few places need the look.
    return plain_words(F.regexp_replace(units, r"\p{Lu}(?<=[\p{L}0-9,;] .)\p{Ll}+", NAME))


def _placed_windows(texts: DataFrame, key: str, words: str, values: str, at: str) -> DataFrame:
    """One row per window hash of the template and of the text itself, with the position ``at`` of its first word.

    Words are hashed once each, and windows from those hashes. A text shorter
    than a window is one window, so it only meets texts of the same words.
    """
    hashed = texts.select(key, *[F.transform(c, lambda word: F.xxhash64(word)).alias(c) for c in (words, values)])
    starts = F.when(F.size(words) > 0, F.sequence(F.lit(1), F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(1))))
    starts = F.coalesce(starts, F.array().cast("array<int>"))
    windows = lambda kind: F.transform(starts, lambda first: F.xxhash64(F.slice(kind, first, WINDOW_WORDS)))
    both = hashed.select(key, windows(words).alias("template"), windows(values).alias("written"))
    placed = both.select(key, F.posexplode(F.arrays_zip("template", "written")).alias(at, "hashes"))
    template, written = F.col("hashes.template"), F.col("hashes.written")
    different = F.when(template == written, F.array(template)).otherwise(F.array(template, written))
    return placed.select(key, at, F.explode(different).alias("window"))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of documents and the benchmark questions they contain.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``. Returns ``doc_id``, ``item_id``, ``matched_words`` and
    ``item_words``, one row per pair. Each word of a question counts once,
    however often the document repeats it. Null or empty texts match nothing.
    Questions of fewer than five words are compared whole: they leak where they
    are all that a document says.
    """
    items = stored(
        benchmark.where("text is not null")
        .select("item_id", template_words("text").alias("item"), plain_words("text").alias("item_values"))
        .distinct(),
        "benchmark-items",
    )
    item_windows = stored(_placed_windows(items, "item_id", "item", "item_values", "item_at"), "benchmark-windows")
    texts = docs.where("text is not null").select("doc_id", "text")
    doc_words = texts.select("doc_id", template_words("text").alias("words"), plain_words("text").alias("values"))
    hits = _placed_windows(doc_words, "doc_id", "words", "values", "doc_at").join(item_windows, "window")
    shift = (F.col("doc_at") - F.col("item_at")).alias("shift")
    aligned = stored(hits.select("doc_id", "item_id", shift).distinct(), "alignments")

    # Ids alone decide which texts are read again, so whole texts are not shuffled while these ids are few.
    hit = stored(aligned.select("doc_id").distinct(), "hit-documents")
    found = texts.join(hit, "doc_id", "left_semi").distinct()
    found = found.select("doc_id", template_words("text").alias("words"), plain_words("text").alias("values"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(BLOCK_WORDS))
    cut = lambda words, at: F.slice(words, at + 1, BLOCK_WORDS)
    block = lambda at: F.struct(at.alias("start"), cut(F.col("words"), at).alias("words"), cut(F.col("values"), at).alias("values"))
    blocks = stored(found.select("doc_id", F.inline(F.transform(starts, block))), "document-blocks")

    sized = aligned.join(items.select("item_id", F.size("item").alias("item_words")).distinct(), "item_id")
    block_of = lambda at: F.floor(F.greatest(at, F.lit(0)) / BLOCK_WORDS).cast("int") * BLOCK_WORDS
    reached = F.sequence(block_of(F.col("shift")), block_of(F.col("shift") + F.col("item_words") - 1), F.lit(BLOCK_WORDS))
    stretches = (
        sized.select("doc_id", "item_id", "shift", F.explode(reached).alias("start"))
        .distinct()
        .join(blocks, ["doc_id", "start"])
        .groupBy("doc_id", "item_id", "shift")
        .agg(F.sort_array(F.collect_list(F.struct("start", "words", "values"))).alias("parts"))
        .select(
            "doc_id",
            "item_id",
            "shift",
            (F.col("shift") - F.get("parts.start", F.lit(0))).alias("first"),
            F.flatten("parts.words").alias("words"),
            F.flatten("parts.values").alias("values"),
        )
    )
    given = lambda words, at: F.get(words, F.col("first") + at)
    compared = stretches.join(items, "item_id").select(
        "doc_id",
        "item_id",
        "shift",
        F.size("item").alias("item_words"),
        F.transform(
            "item",
            lambda word, at: F.struct(
                at.alias("at"),
                (F.get("item_values", at) == given("values", at)).alias("literal"),
                (word.rlike("^[0-9]") & (word == given("words", at))).alias("slot"),
                F.get("item_values", at).alias("asked"),
                given("values", at).alias("given"),
            ),
        ).alias("places"),
    )
    slots = F.filter("places", lambda p: p["slot"])
    asked = F.size(F.array_distinct(F.transform(slots, lambda p: p["asked"])))
    replaced = F.size(F.array_distinct(F.transform(slots, lambda p: F.struct(p["asked"], p["given"]))))
    positions = lambda kept: F.transform(F.filter("places", kept), lambda p: p["at"])
    matched = compared.select(
        "doc_id",
        "item_id",
        "item_words",
        "shift",
        positions(lambda p: p["literal"]).alias("literal"),
        positions(lambda p: p["literal"] | (p["slot"] & (asked == replaced))).alias("matched"),
    )
    passage = Window.partitionBy("doc_id", "item_id").orderBy("shift").rangeBetween(0, EDITED_WORDS)
    words = lambda places: F.size(F.array_distinct(F.flatten(F.collect_list(places).over(passage))))
    needed = F.least(F.lit(LEAK_WORDS), F.ceil(F.col("item_words") * LEAK_SHARE))
    return (
        matched.select("doc_id", "item_id", "item_words", words("literal").alias("literal"), words("matched").alias("matched_words"))
        .where((F.col("matched_words") >= needed) & (2 * F.col("literal") >= needed))
        .groupBy("doc_id", "item_id", "item_words")
        .agg(F.max("matched_words").alias("matched_words"))
        .select("doc_id", "item_id", "matched_words", "item_words")
    )
