"""SentencePiece encoding and decoding that shares work between words with a common start.

The distinct new words of a batch, marked with their leading spaces, are sorted, which lays them out as
a depth-first walk through their trie. For every node a forward pass keeps the piece that ends the best
encoding of that prefix, and a word starts from the node where it leaves the word before it.

The vocabulary is of the BPE kind, whose best encoding is the one its merges give, not the one with the
largest sum of scores. That encoding has a local rule: it is the only one in which no two neighbouring
pieces would merge differently if they stood alone. So the forward pass takes, for each prefix, the piece
that can stand next to the one before it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.arrow_text import portions, schema_with, text_buffer

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"
_MOST_PAIRS = 1_000_000
_MOST_WORDS = 300_000
_PORTION = 8_000_000
"""Bytes of text that are encoded together; a longer text is a portion of its own."""
_NOTHING = -1


class PieceEncoder:
    """Encodes and decodes with the vocabulary of a SentencePiece BPE model."""

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.texts = [model.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {self.texts[i]: i for i in plain}
        self.scores = {self.texts[i]: model.get_score(i) for i in plain}
        self.reach: dict[str, int] = {}  # longest piece by its last three characters
        for piece in self.ids:
            self.reach[piece[-3:]] = max(len(piece), self.reach.get(piece[-3:], 2))
        self.bytes = {int(self.texts[i][1:-1], 16): i for i in ids if model.is_byte(i)}
        raw = [bytes([int(t[1:-1], 16)]) if model.is_byte(i) else t.replace(SPACE, " ").encode() for i, t in enumerate(self.texts)]
        raw = [b"" if model.is_control(i) else r for i, r in enumerate(raw)]
        # Each piece inside a text, each piece at its start, and nothing for a null id.
        self.raw = pa.array([*raw, *(r.removeprefix(b" ") for r in raw), b""], pa.large_binary())
        self.packed = [np.int32(i).tobytes() for i in ids]
        self.words: dict[str, bytes] = {}
        self.pairs: dict[int, bool] = {}
        self.merges: dict[str, list[tuple[float, str, str]]] = {}

    def steps(self, piece: str) -> list[tuple[float, str, str]]:
        """The merges that build a piece from its characters, best score first, then leftmost.

        Each is given by its score and the first and last part before it; the piece itself comes last.
        """
        known = self.merges.get(piece)
        if known is None:
            known, parts, scores = [], list(piece), self.scores
            while True:
                options = [(-scores[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in scores]
                if not options:
                    break
                score, k = min(options)
                known.append((-score, parts[0], parts[-1]))
                parts[k : k + 2] = [parts[k] + parts[k + 1]]
            known.append((-np.inf, parts[0], parts[-1]))
            if len(self.merges) >= _MOST_PAIRS:
                self.merges.clear()
            self.merges[piece] = known
        return known

    def fits(self, left: int, right: int) -> bool:
        """Whether two pieces stay as they are next to each other: no merge across their border comes first."""
        if len(self.pairs) >= _MOST_PAIRS:
            self.pairs.clear()
        fits = self.pairs[left << 32 | right] = self._stay_apart(self.steps(self.texts[left]), self.steps(self.texts[right]))
        return fits

    def _stay_apart(self, left: list[tuple[float, str, str]], right: list[tuple[float, str, str]]) -> bool:
        i = j = 0
        while True:
            (left_score, _, last), (right_score, first, _) = left[i], right[j]
            across = self.scores.get(last + first)
            if across is not None and across > left_score and across >= right_score:
                return False
            if i == len(left) - 1 and j == len(right) - 1:
                return True
            if left_score >= right_score:
                i += 1
            else:
                j += 1

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Piece ids of distinct words, as 32-bit integers.

        ``lasts`` holds the piece that ends each prefix of the word at hand and ``starts`` where that piece
        starts; the word's end leads back through them. A character outside the vocabulary becomes byte
        pieces and merges with nothing.
        """
        found, before, lasts, starts = {}, "", [_NOTHING], [0]
        vocabulary, reach, pairs, packed = self.ids, self.reach, self.pairs, self.packed
        for plain in sorted(words):
            word = plain.replace(" ", SPACE)
            shared = 0
            for a, b in zip(word, before, strict=False):
                if a != b:
                    break
                shared += 1
            del lasts[shared + 1 :], starts[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for start in range(max(0, end - reach.get(word[max(0, end - 3) : end], 2)), end):
                    piece = vocabulary.get(word[start:end])
                    if piece is None:
                        continue
                    left = lasts[start]
                    if left != _NOTHING:
                        fits = pairs.get(left << 32 | piece)
                        if not (self.fits(left, piece) if fits is None else fits):
                            continue
                    lasts.append(piece)
                    starts.append(start)
                    break
                else:
                    lasts.append(_NOTHING)
                    starts.append(end - 1)
            codes, end = [], len(word)
            while end:
                piece, start = lasts[end], starts[end]
                codes.append(packed[piece] if piece != _NOTHING else b"".join([packed[self.bytes[b]] for b in word[start].encode()]))
                end = start
            found[plain] = b"".join(reversed(codes))
            before = word
        return found

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Piece ids of each whole text; null and empty texts have none.

        The mark for a space, written out in a text, is a space to the vocabulary. Arrow finds the distinct words and puts their ids in place of the words again.
        """
        texts = pc.replace_substring(texts, SPACE, " ")
        data, rows = text_buffer(pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")))
        starts = _word_starts(data[: rows[-1]], rows[:-1])
        bounds = np.append(starts, rows[-1])
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)]).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.words) > _MOST_WORDS:
            self.words.clear()
        known = self.words
        known.update(self.encode_words([word for word in distinct if word not in known]))
        _, ends, ids = pa.array([known[word] for word in distinct], pa.large_binary()).take(words.indices).buffers()
        sizes = np.frombuffer(ends, np.int64)[np.searchsorted(starts, rows)] // 4
        flat = np.frombuffer(ids or b"", np.int32)[: sizes[-1]]
        return pa.ListArray.from_arrays(pa.array(sizes.astype(np.int32)), pa.array(flat))

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The texts of lists of piece ids, without the space that encoding puts first; null for a null list."""
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        ends = np.append(0, np.cumsum(sizes))
        ids = lists.flatten().fill_null(len(self.raw) - 1).to_numpy().copy()
        firsts = ends[:-1][sizes > 0]
        ids[firsts] = np.minimum(ids[firsts] + len(self.texts), len(self.raw) - 1)
        _, offsets, data = self.raw.take(pa.array(ids)).buffers()
        bounds = np.frombuffer(offsets, np.int64)[ends]
        joined = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(bounds), data])
        try:
            texts = joined.cast(pa.string())
        except pa.ArrowInvalid:  # byte pieces that form no character
            texts = pa.array([raw.decode("utf-8", "replace") for raw in joined.to_pylist()], pa.string())
        return pc.if_else(lists.is_valid(), texts, None)


def _word_starts(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where words start in UTF-8 texts: at a row's start, the first of several spaces, and before and after a line end."""
    space, line = data == 32, data == 10
    first = space | line
    first[1:] &= ~space[:-1] | line[1:]
    first[1:] |= line[:-1]
    first[rows[rows < len(data)]] = True
    return np.flatnonzero(first)


@lru_cache(maxsize=1)
def load_pieces(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def _file(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_pieces(documents: DataFrame, path: str | None = None, decode: bool = False) -> DataFrame:
    """Adds ``pieces``, the piece ids of each whole ``text``; null and empty texts have an empty list.

    ``path`` is a SentencePiece BPE model that each executor can read; without one it is
    ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names there. Rows and other columns stay.
    ``decode`` adds ``decoded`` in the same pass, the text that the pieces stand for.
    """
    added = ["pieces", "decoded"] if decode else ["pieces"]
    plain = documents.drop(*added)
    names = plain.columns
    at = [name.lower() for name in names].index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_pieces(_file(path))
        for batch in batches:
            for part in portions(batch, pc.binary_length(batch.column(at)), _PORTION):
                pieces = encoder.encode(part.column(at))
                results = [pieces, encoder.decode(pieces)] if decode else [pieces]
                yield pa.RecordBatch.from_arrays([*part.columns, *results], names=[*names, *added])

    return plain.mapInArrow(run, schema_with(plain, "pieces array<int>" + ", decoded string" * decode))


def decode_pieces(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """Adds ``decoded``, the text that ``pieces`` stand for; null for a null list."""
    plain = encoded.drop("decoded")
    names = plain.columns
    at = [name.lower() for name in names].index("pieces")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_pieces(_file(path))
        for batch in batches:
            for part in portions(batch, pc.list_value_length(batch.column(at)), _PORTION // 4):
                yield pa.RecordBatch.from_arrays([*part.columns, encoder.decode(part.column(at))], names=[*names, "decoded"])

    return plain.mapInArrow(run, schema_with(plain, "decoded string"))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_pieces(documents, decode=True)
    return encoded.select("doc_id", "pieces", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))
