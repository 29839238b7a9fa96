"""Encoding and decoding with SentencePiece vocabularies.

Texts are marked the way SentencePiece does it (a mark in front and for each space) and cut into marked words, which no
piece crosses.  The distinct words are sorted, which is the order of a depth-first walk of their trie, and segmented by a
forward (Viterbi) pass over their characters; a word starts from the scores that it shares with the word before it.

For a unigram vocabulary the best path has the highest sum of piece scores.  For a merge (BPE) vocabulary a step from one
piece to the next is only allowed when merging their joint text gives exactly these two pieces; one path remains,
and it is the one that merging the whole word would give.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from math import inf

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import free_memory, slices

MARK = "▁"

#: Most distinct words, and characters in them, that a task remembers before it forgets those not met lately; in text
#: without spaces a word can be as long as a document.
WORDS_KEPT = 120_000
CHARACTERS_KEPT = 4_000_000

#: Pairs of neighbouring pieces whose merging is remembered.
PAIRS_KEPT = 1 << 18

_ABSENT = object()


class Words:
    """The packed piece ids of words.  When there are too many, only those met since the last time are kept."""

    def __init__(self):
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.characters = 0

    def unknown(self, words: set[str]) -> list[str]:
        """Those of ``words`` that are not remembered, sorted; the others count as met."""
        missing = words.difference(self.recent)
        again = missing.intersection(self.older)
        self.add((word, self.older[word]) for word in again)
        return sorted(missing - again)

    def add(self, pairs: Iterable[tuple[str, bytes]]) -> None:
        for word, ids in pairs:
            self.recent[word] = ids
            self.characters += len(word)

    def make_room(self) -> None:
        if len(self.recent) > WORDS_KEPT or self.characters > CHARACTERS_KEPT:
            self.older, self.recent, self.characters = self.recent, {}, 0


class Vocabulary:
    """The pieces of a SentencePiece model, from the bytes of its file."""

    def __init__(self, model: bytes):
        reader = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [reader.id_to_piece(i) for i in range(len(reader))]
        special = [reader.is_control(i) or reader.is_unknown(i) or reader.is_byte(i) for i in range(len(reader))]
        self.ids = {n: i for i, n in enumerate(names) if not special[i]}
        self.scores = {n: reader.get_score(i) for n, i in self.ids.items()}
        self.unknown = reader.unk_id()
        self.bytes = {int(n[1:-1], 16): i for i, n in enumerate(names) if reader.is_byte(i)}
        #: Scores of all endings of pieces; an ending that is no piece itself has none.
        self.endings = {n[i:]: self.scores.get(n[i:]) for n in self.ids for i in range(len(n))}
        self.merges = _is_merge_model(model)
        self.unknown_score = min(self.scores.values(), default=0.0) - 10
        values = {i: bytes([b]) for b, i in self.bytes.items()} | {i: n.encode() for n, i in self.ids.items()}
        self.values = [values.get(i, b"") for i in range(len(names))]
        self.values[self.unknown] = " ⁇ ".encode()
        if any(MARK in n.lstrip(MARK) for n in self.ids):
            raise ValueError("the vocabulary has pieces that cross words")
        # A line break that no piece contains also ends a word, which leaves fewer distinct words.
        line = "" if any("\n" in n for n in self.ids) else "\n"
        self.words = re.compile(f"{line or '(?!)'}|{MARK}*[^{MARK}{line}]+|{MARK}+")
        self.fits = lru_cache(PAIRS_KEPT)(self._fits)
        self._edges, self._piece_ids = cache(self._growth), cache(self._spelt)

    def forget(self) -> None:
        """Free what was remembered about pieces; a worker process lives on and shares its executor's memory."""
        for remembered in (self.fits, self._edges, self._piece_ids):
            remembered.cache_clear()

    def _growth(self, text: str) -> tuple[list, list] | None:
        """The parts that stand at the left and at the right end of ``text`` while it is merged, each with the score at
        which it forms; None when merging does not end in one piece."""
        parts = [(c, inf, [(c, inf)], [(c, inf)]) for c in text]
        while len(parts) > 1:
            pairs = [(self.scores.get(a[0] + b[0], -inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            score, i = max(pairs)
            if score == -inf:
                return None
            a, b = parts[-i:2 - i]
            score = min(score, a[1], b[1])
            whole = (a[0] + b[0], score)
            parts[-i:2 - i] = [(*whole, [*a[2], whole], [*b[3], whole])]
        return parts[0][2:]

    def _fits(self, left: str, right: str) -> bool:
        """Whether merging the text of two pieces gives these two; with an empty ``left``, whether ``right`` is whole.

        Both pieces grow at the border between them until they are whole, unless a merge across the border comes first.
        """
        a, b = self._edges(left) if left else ([], []), self._edges(right)
        if a is None or b is None or not left:
            return b is not None
        a, b, i, j = a[1], b[0], 0, 0
        while True:
            across = self.scores.get(a[i][0] + b[j][0], -inf)
            grow_a = a[i + 1][1] if i + 1 < len(a) else -inf
            grow_b = b[j + 1][1] if j + 1 < len(b) else -inf
            if across > grow_a and across >= grow_b:
                return False
            if grow_a == grow_b == -inf:
                return True
            if grow_a >= grow_b:
                i += 1
            else:
                j += 1

    def segment(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """The packed piece ids of each word; ``words`` are sorted and distinct."""
        before, scores, sizes = "", [0.0], [0]  # for each end: score of the best path to it, length of its last piece
        extend = self._extend_merges if self.merges else self._extend_scores
        for word in words:
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del scores[shared + 1:], sizes[shared + 1:]
            extend(word, scores, sizes)
            before, end, pieces = word, len(word), []
            while end:
                pieces.append(word[end - sizes[end]:end])
                end -= sizes[end]
            yield word, b"".join(map(self._piece_ids, reversed(pieces)))

    def _extend_merges(self, word: str, scores: list, sizes: list) -> None:
        """Go on to the end of ``word``: the last piece is the one that merging leaves beside the piece before it."""
        ending, fits = self.endings.get, self.fits
        for end in range(len(sizes), len(word) + 1):
            start = end - 1  # any character may stand alone
            piece = word[start]
            while not fits(word[start - sizes[start]:start], piece):
                start -= 1
                piece = word[start:end]
                while ending(piece) is None:
                    start -= 1
                    piece = word[start:end]
            sizes.append(end - start)

    def _extend_scores(self, word: str, scores: list, sizes: list) -> None:
        """Go on to the end of ``word`` with the best sum of scores."""
        for end in range(len(sizes), len(word) + 1):
            best = size = None
            for start in range(end - 1, -1, -1):
                score = self.endings.get(word[start:end], _ABSENT)
                if score is None or score is _ABSENT:
                    if start + 1 == end:
                        score = self.unknown_score
                    elif score is None:
                        continue
                    else:
                        break
                if best is None or scores[start] + score > best:
                    best, size = scores[start] + score, end - start
            scores.append(best)
            sizes.append(size)

    def _spelt(self, piece: str) -> bytes:
        if piece in self.ids:
            return array("i", [self.ids[piece]]).tobytes()
        return array("i", [self.bytes[b] for b in piece.encode()] if self.bytes else [self.unknown]).tobytes()

    def encode(self, texts: list[str | None], known: Words) -> list[array]:
        """Piece ids of each text.  ``known`` holds the words met so far and gets the new ones."""
        known.make_room()
        parts = [self.words.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        known.add(self.segment(known.unknown(set().union(*parts))))
        return [array("i", b"".join(map(known.recent.__getitem__, words))) for words in parts]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of piece ids; bytes that are no UTF-8 become U+FFFD."""
        text = b"".join(map(self.values.__getitem__, ids)).decode(errors="replace").replace(MARK, " ")
        return text[1:] if text.startswith(" ") else text


def _is_merge_model(model: bytes) -> bool:
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    normal = proto.normalizer_spec
    if normal.precompiled_charsmap or normal.remove_extra_whitespaces or not normal.add_dummy_prefix:
        raise ValueError("only vocabularies for unchanged text with a leading mark are supported")
    return proto.trainer_spec.model_type == proto.trainer_spec.BPE


@lru_cache(maxsize=2)
def _vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``token_ids`` and ``round_trip``, whether decoding them gives the text again.

    ``model_file`` is read where this function is called and travels with the tasks.  A null or empty text has no
    tokens; null does not come back as null, so its ``round_trip`` is false.  A text that holds the mark character itself
    comes back with a space there.  Columns with these names are replaced.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    rows = docs.withColumns({"token_ids": F.array().cast("array<int>"), "round_trip": F.lit(False)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, known = _vocabulary(model), Words()
        for batch in batches:
            for piece in slices(batch, "text"):
                texts = piece["text"].to_pylist()
                ids = vocabulary.encode(texts, known)
                same = pa.array([vocabulary.decode(i) == t for i, t in zip(ids, texts)], pa.bool_())
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                packed = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), np.int32))
                for name, values in (("token_ids", packed), ("round_trip", same)):
                    at = piece.schema.get_field_index(name)
                    piece = piece.set_column(at, piece.schema.field(at), values.cast(piece.schema.field(at).type))
                yield piece
        vocabulary.forget()
        del known
        free_memory()

    return rows.mapInArrow(run, rows.schema)


def decode_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with ``text`` made from ``token_ids``; null ids give a null text."""
    with open(model_file, "rb") as file:
        model = file.read()
    rows = encoded.withColumn("text", F.lit(None).cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model)
        for batch in batches:
            texts = [None if ids is None else vocabulary.decode(ids) for ids in batch["token_ids"].to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    return rows.mapInArrow(run, rows.schema)
