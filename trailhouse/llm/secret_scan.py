"""Find credentials in texts: fixed patterns, and strings that look random.

Strings of token characters are scanned with a sliding window. The window's
Shannon entropy is updated from the counts of the character that enters and
the one that leaves. A string whose best window reaches the limit of its
character class is reported. What a fixed or an allowed pattern explains is
cut out of a string first, and the pieces left are judged one by one.

Texts are read in stretches that end where no pattern can go on, so the work
grows with the length of a text and not with its square.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_CHARS = 12
#: Both classes contain every character that could start a shorter match, so a length limit finds the same matches.
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX_STRING = r"[0-9a-f]{16,}"
KINDS = ("assign", "access", "hex", "entropy")

CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Bits per character from which a window looks random; 20 characters hold 4.32 at most.
HEX_BITS, MIXED_BITS = 3.0, 3.7
#: Identifiers and sample alphabets that are no secrets; an alphabet goes on as far as its letters do.
ALPHABET_END = "m?n?o?p?q?r?s?t?u?v?w?x?y?z?"
ALLOWED = (
    r"(?i)(?<![0-9a-z])[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}(?![0-9a-z])"
    rf"|(?:0123456789)?abcdefghijkl{ALPHABET_END}|0123456789abc?d?e?f?g?h?i?j?k?l?{ALPHABET_END}|1234567890"
)

#: What a stretch must hold for any pattern to match; an assigned value has no fixed length.
ANY_SECRET = rf"{CANDIDATE}|{ACCESS_KEY}|{HEX_STRING}|[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]{{{ASSIGNED_CHARS}}}"
#: Places that no match reaches across: line ends, and spaces that don't belong to an assignment.
BREAK = r"(?:\n|(?<![\x20:=])\x20(?![\x20:=])|\z)"
#: Characters of a stretch, where the text has such a place.
STRETCH_CHARS = 1000
STRETCH = rf"(?s).{{0,{STRETCH_CHARS}}}{BREAK}|.+?{BREAK}"


def _placed(text: Column, pattern: str, kind: int, valid: Column | None = None) -> Column:
    """Matches of ``pattern`` as structs of start, kind, end and text, in code points from 0."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    checked = F.arrays_zip(matches.alias("text"), F.split(text, pattern, -1).alias("gap"), (matches if valid is None else valid).alias("value"))
    empty = F.array().cast("array<struct<start:int,kind:int,end:int,text:string,value:string>>")

    def place(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["gap"])
        end = start + F.length(match["text"])
        span = F.struct(
            start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), match["text"].alias("text"), match["value"].alias("value")
        )
        return F.struct(end.alias("at"), F.when(end.isNull(), state["spans"]).otherwise(F.array_append(state["spans"], span)).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(checked, start, place, lambda state: state["spans"])).otherwise(empty)


def window_entropy(value: Column) -> Column:
    """Largest Shannon entropy, in bits per character, of any window of the string."""
    weights = F.array(*[F.lit(n * log2(n) if n else 0.0) for n in range(WINDOW + 2)])

    def slide(chars: Column) -> Column:
        def count(char: Column, first: Column, length: Column) -> Column:
            return F.size(F.filter(F.slice(chars, first, length), lambda c: c == char))

        def step(state: Column, at: Column) -> Column:
            leaving = F.when(at > WINDOW, count(F.get(chars, at - WINDOW - 1), at - WINDOW, F.lit(WINDOW))).otherwise(0)
            first = F.greatest(at - WINDOW + 1, F.lit(1))
            entering = count(F.get(chars, at - 1), first, at - first)
            total = (
                state["total"]
                + F.when(leaving > 0, F.get(weights, leaving - 1) - F.get(weights, leaving)).otherwise(0.0)
                + F.get(weights, entering + 1)
                - F.get(weights, entering)
            )
            least = F.when(at >= WINDOW, F.least(state["least"], total)).otherwise(state["least"])
            return F.struct(total.alias("total"), least.alias("least"))

        start = F.struct(F.lit(0.0).alias("total"), F.lit(WINDOW * log2(WINDOW)).alias("least"))
        return F.aggregate(F.sequence(F.lit(1), F.size(chars)), start, step, lambda s: F.lit(log2(WINDOW)) - s["least"] / WINDOW)

    return F.transform(F.array(F.split(value, "")), slide)[0]


def looks_random(value: Column) -> Column:
    """Whether a string mixes capitals, small letters or digits and reaches its class's entropy limit."""
    limit = F.when(value.rlike("^[0-9a-fA-F-]+$"), HEX_BITS).otherwise(MIXED_BITS)
    mixed = (value.rlike("[0-9]") & value.rlike("[A-Za-z]")) | (value.rlike("[a-z]") & value.rlike("[A-Z]"))
    return F.when(mixed, window_entropy(value) >= limit).otherwise(False)


def _pieces(span: Column, cuts: Column) -> Column:
    """What is left of a span between ``cuts``, which are sorted by start, in pieces of at least one window."""
    piece = lambda start, end: F.struct(
        start.alias("start"),
        span["kind"].alias("kind"),
        end.alias("end"),
        F.substr(span["text"], start - span["start"] + 1, end - start).alias("text"),
    )
    inside = F.filter(cuts, lambda c: (c["start"] < span["end"]) & (c["end"] > span["start"]))
    starts = F.concat(F.array(span["start"]), F.transform(inside, lambda c: c["end"]))
    ends = F.concat(F.transform(inside, lambda c: c["start"]), F.array(span["end"]))
    # A long cut may reach over later ones, so a piece starts where all cuts before it have ended.
    reached = F.transform(starts, lambda _, k: F.array_max(F.slice(starts, 1, k + 1)))
    bounds = F.filter(F.arrays_zip(reached.alias("start"), ends.alias("end")), lambda b: b["end"] - b["start"] >= WINDOW)
    return F.transform(bounds, lambda b: piece(b["start"], b["end"]))


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), then)[0]


def _spans(text: Column) -> Column:
    """Spans of possible secrets in one stretch, by start and kind."""
    assigned = _placed(text, ASSIGNMENT, 0, F.regexp_extract_all(text, F.lit(ASSIGNMENT), F.lit(2)))
    known = F.concat(
        F.filter(assigned, lambda s: F.length(s["value"]) >= ASSIGNED_CHARS), _placed(text, ACCESS_KEY, 1), _placed(text, HEX_STRING, 2)
    )

    def judged(own: Column) -> Column:
        cuts = F.array_sort(F.concat(own, _placed(text, ALLOWED, 4)))
        left = _once(cuts, lambda cut: F.flatten(F.transform(_placed(text, CANDIDATE, 3), lambda c: _pieces(c, cut))))
        found = F.transform(own, lambda s: s.dropFields("value"))
        random = F.when(text.rlike(CANDIDATE), F.filter(left, lambda s: looks_random(s["text"]))).otherwise(F.slice(found, 1, 0))
        return F.array_sort(F.concat(found, random))

    return _once(known, judged)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Spans of possible secrets in every document.

    Needs ``doc_id`` and ``text``; a null text counts as empty. Returns
    ``doc_id`` and ``spans``, structs of ``start``, ``kind`` (index into
    ``KINDS``), ``end`` (exclusive) and ``text``, by start and kind. Positions
    are code points. Of random-looking strings, the parts found by a pattern are
    not reported again.
    """
    none = F.array().cast("array<struct<start:int,kind:int,end:int,text:string>>")

    def placed(stretches: Column, sizes: Column) -> Column:
        before = lambda k: F.aggregate(F.slice(sizes, 1, k), F.lit(0), lambda total, size: total + size)
        moved = lambda spans, by: F.transform(spans, lambda s: s.withField("start", s["start"] + by).withField("end", s["end"] + by))
        found = lambda text, k: F.when(text.rlike(ANY_SECRET), _once(before(k), lambda by: moved(_spans(text), by))).otherwise(none)
        return F.flatten(F.transform(stretches, found))

    stretches = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(STRETCH), F.lit(0))
    spans = _once(stretches, lambda own: _once(F.transform(own, F.length), lambda sizes: placed(own, sizes)))
    return docs.select("doc_id", spans.alias("spans"))


def secret_digests(docs: DataFrame) -> DataFrame:
    """Counts and positions of secrets per document, without the secrets themselves.

    Returns ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256``
    (digest of the pattern spans) and ``spans``, all as ``kind:start:end``.
    """
    names = F.array(*map(F.lit, KINDS))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(docs).select(
        "doc_id",
        *[count(k).alias(f"n_{name}") for k, name in enumerate(KINDS[:3])],
        F.sha2(written(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
