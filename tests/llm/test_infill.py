"""Fill-in-the-middle examples against a brute-force version, and read back exactly."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from trailhouse.llm.infill import UnitIndex, WaveletMatrix, fill_in_middle, restored_text

TEXTS = [None, "", "\n", "\n\n\n", "no line end", "a\nb\n", "a\r\nb", "é漢😀\n" * 40, "has <S> inside\nx", "ends with <\nP>\n<", "one\n" * 3000 + "last"]


def brute(doc_id, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    low, high = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_ranks_equal_counts():
    classes = np.random.default_rng(1).integers(0, 4, 1700).astype(np.uint8)
    matrix = WaveletMatrix(classes)
    for end in (0, 1, 511, 512, 513, 1024, 1699, 1700):
        assert [matrix.rank(kind, end) for kind in range(4)] == np.bincount(classes[:end], minlength=4).tolist()


@pytest.mark.parametrize("unit,pattern", [("lines", r"[^\n]*\n|[^\n]+"), ("words", r"\S*\s|\S+")])
def test_cuts_follow_units(unit, pattern):
    text = "".join(random.Random(2).choices("ab \n", k=300)) + "end"
    units, index = re.findall(pattern, text), UnitIndex(text, unit)
    assert index.count == len(units)
    assert [index.cut_after(k) for k in range(len(units) + 1)] == [len("".join(units[:k])) for k in range(len(units) + 1)]


def test_examples_equal_brute_force_and_read_back(spark):
    rows = [(k, t, "own") for k, t in enumerate(TEXTS * 8)] + [(None, "x\ny\nz", "own"), (3, "twice\n", "own"), (3, "twice\n", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    found = fill_in_middle(docs).withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    # Made-up ids repeat, so rows are compared as sorted lists.
    expected = sorted([(k, *brute(k, t), t or "") for k, t, _ in rows], key=repr)
    assert sorted(map(tuple, found), key=repr) == expected
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).isEmpty()
    assert {r.form for r in fill_in_middle(docs, infill_percent=0).collect()} == {"plain"}
