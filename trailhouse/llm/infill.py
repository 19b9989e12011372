"""Fill-in-the-middle examples: a text cut at two lines and put in another order.

A wavelet matrix over the character classes of a text answers how many
characters of a class lie before any position. Ranks of the classes that end a
unit add up to the number of complete units there, and bisecting on that number
finds each cut.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Character classes.
OTHER, SPACE, LINE_END, MARK = range(4)
#: Classes whose characters end a unit.
UNITS = {"lines": (LINE_END,), "words": (SPACE, LINE_END)}
#: Ranks are kept for every such number of characters and counted in between.
BLOCK = 512

_CLASS_OF = np.full(129, OTHER, np.uint8)
_CLASS_OF[[ord(c) for c in " \t\r\f\v"]] = SPACE
_CLASS_OF[ord("\n")] = LINE_END
_CLASS_OF[[ord(c) for c in ".,;:!?()[]{}\"'"]] = MARK


def character_classes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _CLASS_OF[np.minimum(points, 128)]


class WaveletMatrix:
    """Rank queries over a sequence of class numbers below ``2**bits``."""

    def __init__(self, classes: np.ndarray, bits: int = 2) -> None:
        self.size = len(classes)
        self.levels: list[tuple[int, np.ndarray, np.ndarray, int]] = []
        for level in reversed(range(bits)):
            ones = (classes >> level & 1).astype(bool)
            in_block = np.add.reduceat(ones, np.arange(0, self.size, BLOCK), dtype=np.int64) if self.size else np.empty(0, np.int64)
            before = np.concatenate([[0], np.cumsum(in_block)])
            self.levels.append((level, ones, before, self.size - int(before[-1])))
            classes = np.concatenate([classes[~ones], classes[ones]])

    def rank(self, kind: int, end: int) -> int:
        """How many of the first ``end`` characters are of the class ``kind``."""
        start = 0
        for level, ones, before, zeros in self.levels:
            first, last = (int(before[k // BLOCK]) + int(np.count_nonzero(ones[k // BLOCK * BLOCK : k])) for k in (start, end))
            start, end = (zeros + first, zeros + last) if kind >> level & 1 else (start - first, end - last)
        return end - start


class UnitIndex:
    """Units (lines or words) of a text, each with the character that ends it."""

    def __init__(self, text: str, unit: str = "lines") -> None:
        classes = character_classes(text)
        self.ends, self.matrix = UNITS[unit], WaveletMatrix(classes)
        self.open_end = bool(len(classes)) and int(classes[-1]) not in self.ends
        self.count = self.complete(len(classes)) + self.open_end

    def complete(self, end: int) -> int:
        """Units that are complete within the first ``end`` characters."""
        return sum(self.matrix.rank(kind, end) for kind in self.ends)

    def cut_after(self, units: int) -> int:
        """Position behind the first ``units`` units."""
        if units == self.count:
            return self.matrix.size
        return bisect_left(range(self.matrix.size + 1), units, key=self.complete)


def rearranged(text: str, draws: tuple[int, int, int, int], unit: str, infill_percent: int, suffix_first_percent: int) -> tuple:
    """Unit count, form, length of prefix and middle, and the output for one text."""
    index = UnitIndex(text, unit)
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= infill_percent:
        return index.count, "plain", None, None, text
    first, last = (index.cut_after(k) for k in sorted(draw % (index.count + 1) for draw in draws[:2]))
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    if draws[3] % 100 < suffix_first_percent:
        return index.count, "spm", len(prefix), len(middle), f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return index.count, "psm", len(prefix), len(middle), f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(
    docs: DataFrame, seed: int = 7, unit: str = "lines", infill_percent: int = 100, suffix_first_percent: int = 50
) -> DataFrame:
    """Every document as a fill-in-the-middle example.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``n`` (units of the text), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``. The form is ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix first) or ``plain``: the text as it is, for empty
    and null texts, for texts that already hold a marker, and for the share
    left out by ``infill_percent``. Cuts and form follow from ``seed`` and
    ``doc_id`` alone, so repeated rows give repeated examples.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, drawn in zip(batch["text"].to_pylist(), batch["drawn"].to_pylist()):
                draws = tuple(int(drawn[k : k + 8], 16) for k in range(0, 32, 8))
                rows.append(rearranged(text or "", draws, unit, infill_percent, suffix_first_percent))
            columns = list(zip(*rows)) or [()] * len(types)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns, types)], names)

    return docs.select(F.col("doc_id").cast("long"), "text", digest.alias("drawn")).mapInArrow(rearrange, schema)


def restored_text(output: Column, form: Column) -> Column:
    """The text behind an example. No text with a marker is ever rearranged, so the markers part it."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    part = lambda k: F.get(parts, F.lit(k))
    return (
        F.when(form == "psm", F.concat(part(1), part(3), part(2))).when(form == "spm", F.concat(part(2), part(3), part(1))).otherwise(output)
    )
