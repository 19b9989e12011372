"""Counts over whole document texts, and the features that quality models read."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_chars",
    "n_lines",
    "n_capitals",
    "n_letters",
    "n_digits",
    "n_exclamations",
    "n_distinct_words",
)
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice, first occurrences included."""
    if len(words) < 4:
        return 0
    first: dict[bytes, int] = {}
    ids = np.array([first.setdefault(w, len(first)) for w in words], np.int64)
    windows = ids[:-2] * len(first) + ids[1:-1]
    if len(first) >= 2**21:
        windows = np.unique(windows, return_inverse=True)[1]
    windows = windows * len(first) + ids[2:]
    order = np.argsort(windows, kind="stable")
    twin = windows[order[1:]] == windows[order[:-1]]
    covered = np.zeros(len(words), bool)
    for starts in (order[1:][twin], order[:-1][twin]):
        for k in range(3):
            covered[starts + k] = True
    return int(covered.sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of one text. Words end at ASCII white space; a null counts as empty."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    n_chars = len(raw) - int(seen[0x80:0xC0].sum())
    lines = [line for line in raw.split(b"\n") if line.strip()]
    capitals, small = int(seen[65:91].sum()), int(seen[97:123].sum())
    return (
        len(words),
        n_chars - int(seen[list(WHITE_SPACE)].sum()),
        int(seen[list(SYMBOLS)].sum()),
        len(lines) - len(set(lines)),
        repeated_words(words),
        n_chars,
        int(seen[10]) + 1,
        capitals,
        capitals + small,
        int(seen[48:58].sum()),
        int(seen[33]),
        len(set(words)),
    )


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = pd.DataFrame([text_counts(t) for t in batch["text"]], columns=COUNTS, dtype="int64")
        counts.insert(0, "doc_id", batch["doc_id"].to_numpy())
        yield counts


def document_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``COUNTS`` of every document's whole text."""
    return docs.select("doc_id", "text").mapInPandas(_count, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


FEATURES = (
    "words",
    "word_length",
    "symbols",
    "duplicate_lines",
    "repeated",
    "capitals",
    "digits",
    "exclamations",
    "distinct",
    "line_words",
)


def features(counts: pd.DataFrame) -> np.ndarray:
    """One row of ``FEATURES`` per document; every value is finite, also for empty texts."""
    words = np.maximum(counts["n_words"].to_numpy(float), 1)
    ratio = lambda part, whole: counts[part].to_numpy(float) / np.maximum(counts[whole].to_numpy(float), 1)
    return np.column_stack(
        [
            np.log1p(counts["n_words"].to_numpy(float)),
            np.log1p(ratio("word_chars", "n_words")),
            np.log1p(ratio("n_symbols", "n_words")),
            ratio("n_dup_lines", "n_lines"),
            ratio("n_repeat_words", "n_words"),
            ratio("n_capitals", "n_letters"),
            ratio("n_digits", "n_chars"),
            np.log1p(ratio("n_exclamations", "n_words")),
            np.log(np.maximum(counts["n_distinct_words"].to_numpy(float), 1)) / np.log(words + 1),
            np.log1p(words / counts["n_lines"].to_numpy(float)),
        ]
    )
