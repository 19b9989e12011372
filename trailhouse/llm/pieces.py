"""Encode texts into the ids of a SentencePiece vocabulary, and back.

The encoder is a Viterbi search over the pieces that end at each character. It
keeps back-pointers for a window of a few longest pieces only: as soon as all
surviving paths meet in one boundary, the ids before it are final. No piece
reaches across the start of a word, so in ordinary text all paths meet at every
word, and the ids of a stretch between two such places are remembered.

For vocabularies learned by merging pairs, a path survives when merging would
leave each two neighbouring pieces as they are. One path does, and its ids are
those that the merges give, without running them over the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import chain

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: Encoded words that each Python worker remembers.
CACHED_WORDS = 400_000
#: Pieces whose fits with others each Python worker remembers.
CACHED_JOINS = 50_000
#: Longest stretch that is remembered.
REMEMBERED_CHARS = 64
#: Stands before the first piece of a text.
START = -(2**31)


class PieceVocabulary:
    """Pieces of a merge-based model with byte fallback, as read from its file."""

    def __init__(self, model_file: str) -> None:
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.vocab_size())
        self.text = [model.id_to_piece(i) for i in ids]
        self.bytes = {int(self.text[i][3:5], 16): i for i in ids if model.is_byte(i)}
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.scores = {self.text[i]: model.get_score(i) for i in plain}
        self.longest = max(map(len, self.scores))
        self.written = [b""] * len(self.text)
        for i in plain:
            self.written[i] = self.text[i].replace(SPACE, " ").encode()
        for value, i in self.bytes.items():
            self.written[i] = bytes([value])
        if any(SPACE in t.lstrip(SPACE) or "\n" in t for t in self.scores):
            raise ValueError("pieces that span words are not supported")
        #: Id of each piece; -1 for texts that only start one.
        self.entries = {t[:k]: -1 for t in self.scores for k in range(1, len(t))} | {self.text[i]: i for i in plain}
        self.words = _RUNS if all(_RUNS.fullmatch(t) for t in self.scores) else _WORDS
        #: Whether merging leaves a piece and the one behind it as they are, as far as known.
        self.joins: dict[int, dict[int, bool]] = {}
        self.word = lru_cache(maxsize=CACHED_WORDS)(lambda word: tuple(self.search(word)))

    def merge(self, text: str) -> list[str]:
        """Join neighbours into the best-scored piece, leftmost first, until none is left."""
        parts, none = list(text), float("-inf")
        score = lambda k: self.scores.get(parts[k] + parts[k + 1], none)
        scores = [score(k) for k in range(len(parts) - 1)]
        while scores and (best := max(scores)) > none:
            k = scores.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            del scores[k]
            if k:
                scores[k - 1] = score(k - 1)
            if k < len(scores):
                scores[k] = score(k)
        return parts

    def _fit(self, left: int, right: int) -> bool:
        """Whether merging leaves two neighbouring pieces (or the first piece) as they are."""
        parts = [self._spelled(own) for own in (left, right) if own != START]
        return self.merge("".join(parts)) == parts

    def _spelled(self, own: int) -> str:
        """Text of an id; characters that are no pieces have negative ids."""
        return self.text[own] if own >= 0 else chr(-2 - own)

    def _paths(self, text: str, before: int) -> tuple[list[int | None], list[int]]:
        """Last piece of the path to each boundary of ``text``, and where that piece starts."""
        entry, joins, size = self.entries.get, self.joins, len(text)
        last: list[int | None] = [before] + [None] * size
        back = [0] * (size + 1)
        for start in range(size):
            before = last[start]
            if before is None:
                continue
            fits = joins.get(before)
            if fits is None:
                if len(joins) >= CACHED_JOINS:
                    joins.clear()
                fits = joins[before] = {}
            own = entry(text[start])
            more = own is not None
            if own is None or own < 0:
                own = -2 - ord(text[start])
            end = start + 1
            while True:
                if own != -1 and last[end] is None:
                    if own not in fits:
                        fits[own] = self._fit(before, own)
                    if fits[own]:
                        last[end], back[end] = own, start
                end += 1
                if not more or end > size:
                    break
                own = entry(text[start:end])
                if own is None:
                    break
        return last, back

    def search(self, text: str) -> Iterator[int]:
        """Ids of a text, each given out as soon as it is final."""
        done, before, window = 0, START, 5 * self.longest
        while done < len(text):
            part = text[done : done + window]
            last, back = self._paths(part, before)
            end = len(part)
            if done + end < len(text):
                end = self._meeting(last, back, end - self.longest)
            if not end:
                window *= 2
                continue
            yield from self._path_ids(last, back, end)
            done, before, window = done + end, last[end], 5 * self.longest

    def _meeting(self, last: list[int | None], back: list[int], at: int) -> int:
        """The last boundary that all paths reaching to or past ``at`` have in common."""
        live = {k for k in range(at, len(last)) if last[k] is not None}
        while len(live) > 1:
            furthest = max(live)
            live.remove(furthest)
            live.add(back[furthest])
        return live.pop()

    def _path_ids(self, last: list[int | None], back: list[int], end: int) -> list[int]:
        path = []
        while end > 0:
            path.append(last[end])
            end = back[end]
        path.reverse()
        if min(path) >= 0:
            return path
        ids: list[int] = []
        for own in path:
            ids += [own] if own >= 0 else [self.bytes[b] for b in chr(-2 - own).encode("utf-8", "surrogatepass")]
        return ids

    def stream(self, text: str) -> Iterator[tuple[int, ...]]:
        """Ids of a text, given out wherever all paths meet: at every word, and inside very long ones."""
        remembered = self.word
        for word in self.words.findall(SPACE + text.replace(" ", SPACE)) if text else ():
            if len(word) <= REMEMBERED_CHARS:
                yield remembered(word)
            else:
                for own in self.search(word):
                    yield (own,)

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text."""
        return list(chain.from_iterable(self.stream(text)))

    def decode(self, ids: list[int]) -> str:
        """The text of encoded ids, without the space that encoding puts in front."""
        return b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "replace")[1:]


#: Stretches that no piece reaches beyond: words, or runs of letters and of other characters
#: where no piece mixes the two.
_WORDS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
_RUNS = re.compile(rf"{SPACE}*[^\W\d_²³¹]+|{SPACE}*(?:[\W\d_²³¹](?<![{SPACE}\n]))+|{SPACE}+|\n")


@cache
def _vocabulary(file_name: str) -> PieceVocabulary:
    return PieceVocabulary(SparkFiles.get(file_name))


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids``, ``n_ids`` and ``restored`` of every document.

    Needs ``doc_id`` and ``text``; a null text counts as empty and has no ids.
    ``restored`` tells whether decoding the ids gives the text back. It fails
    only for texts with U+2581, which the vocabulary uses for the space.
    ``model_file`` is read on the driver's machine and sent to the executors.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    file_name = model_file.rsplit("/", 1)[-1]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(file_name)
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            ids = [vocabulary.encode(text) for text in texts]
            restored = [vocabulary.decode(own) == text for own, text in zip(ids, texts)]
            columns = [pa.array(ids, pa.list_(pa.int32())), pa.array(map(len, ids), pa.int32()), pa.array(restored, pa.bool_())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "ids", "n_ids", "restored"])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(encode, "doc_id long, ids array<int>, n_ids int, restored boolean")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``text`` of every row of ``doc_id`` and ``ids``.

    Null or missing ids give an empty text. Ids that are no valid UTF-8
    together give replacement characters; ids outside the vocabulary are an error.
    """
    encoded.sparkSession.sparkContext.addFile(model_file)
    file_name = model_file.rsplit("/", 1)[-1]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(file_name)
        for batch in batches:
            texts = pa.array([vocabulary.decode(ids or []) for ids in batch["ids"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], texts], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(decode, "doc_id long, text string")
