"""Exact token counts of texts of any length.

A huge text is encoded in overlapping chunks. Where two neighbours overlap, both encodings must have a
token start in common at which the text goes from a visible character to white space. The tokenizer's
split pattern always starts a new piece there, whatever stands before or after, and no special token
holds white space. So the left chunk's tokens up to such a place and the right chunk's from it on are
those of the whole text. Where an overlap has no such place, it is widened.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from landfall.llm.arrow_text import schema_with

CHUNK = 1 << 16
OVERLAP = 1 << 9
TOKEN_LIMIT = 512
VOCABULARY = "byte_bpe_50k.json"
_LONG_SPACE = re.compile(r"(?<!\s)\s{50000,}")
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as letters from U+0100."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The byte-level BPE of a ``tokenizers`` file, and the bytes of each token id.

    Encoded with tiktoken, which gives the same tokens several times faster.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    letters = _byte_letters()
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ranks = {bytes(letters[c] for c in t): i for t, i in content["model"]["vocab"].items() if t not in special}
    lengths = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
    for token, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
        lengths[i] = len(token)
    return tiktoken.Encoding(path, pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special), lengths


def _tokens(text: str, path: str) -> np.ndarray:
    """Token ids of a text.

    The split pattern takes white space up to the last character before a visible one as a piece of its
    own. A very long piece of that kind is more than tiktoken's pattern engine can hold, so the
    ``tokenizers`` library encodes it.
    """
    encoding, _ = load_encoding(path)
    parts, at = [], 0
    for run in _LONG_SPACE.finditer(text):
        stop = run.end() - (run.end() < len(text))
        parts.append(encoding.encode_to_numpy(text[at : run.start()], allowed_special="all"))
        parts.append(np.array(_plain_tokenizer(path).encode(text[run.start() : stop], add_special_tokens=False).ids, np.uint32))
        at = stop
    parts.append(encoding.encode_to_numpy(text[at:], allowed_special="all"))
    return np.concatenate(parts)


@lru_cache(maxsize=2)
def _plain_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def _starts(text: str, path: str) -> np.ndarray:
    """Byte offset of each token of a text, and its end."""
    return np.append(0, load_encoding(path)[1][_tokens(text, path)].cumsum())


def _safe_starts(text: str, starts: np.ndarray, first: int, size: int) -> dict[int, int]:
    """Token starts at a visible character's end, by offset in bytes from character ``first`` of ``text``.

    Looks at ``size`` characters only. Values are the number of tokens before.
    """
    at = len(text[:first].encode())
    part = text[first : first + size]
    found = {}
    offset = 0
    index = {int(s): k for k, s in enumerate(starts[np.searchsorted(starts, at) :], np.searchsorted(starts, at))}
    for before, char in zip(part, part[1:], strict=False):
        offset += len(before.encode())
        if char in " \t\n\r" and not before.isspace() and at + offset in index:
            found[offset] = index[at + offset]
    return found


def count_tokens(text: str, path: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Number of tokens of the whole text; ``chunk`` and ``overlap`` are in characters."""
    if len(text) <= chunk + overlap:
        return len(_tokens(text, path))
    total, begin, skipped = 0, 0, 0
    left = _starts(text[: chunk + overlap], path)
    size, shared = chunk + overlap, overlap
    while begin + size < len(text):
        start = begin + size - shared
        right = _starts(text[start : start + chunk + overlap], path)
        ends = _safe_starts(text[begin : begin + size], left, size - shared, shared)
        common = ends.keys() & _safe_starts(text[start : start + shared + 1], right, 0, shared).keys()
        if not common:
            size, shared = min(size + 2 * shared, len(text) - begin), 2 * shared
            left = _starts(text[begin : begin + size], path)
            continue
        place = max(common)
        total += ends[place] - skipped
        skipped = int(np.searchsorted(right, place))
        begin, left, size, shared = start, right, min(chunk + overlap, len(text) - start), overlap
    return total + len(left) - 1 - skipped


def with_token_counts(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Adds ``n_tokens`` (long), the tokens of each whole ``text``, null as an empty text.

    ``path`` is a byte-level BPE file of the ``tokenizers`` library that each executor can read; without
    one it is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names there. No begin or end
    tokens are added; special tokens written out in a text count as such. Rows and other columns stay.
    Time and memory grow with a text's length only, also without any place to cut it.
    """
    plain = documents.drop("n_tokens")
    names = plain.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
        for batch in batches:
            counts = [count_tokens(t.as_py() or "", file) for t in batch.column(len(names))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(counts, pa.int64())], names=[*names, "n_tokens"])

    return plain.select("*", F.col("text").alias("_counted")).mapInArrow(run, schema_with(plain, "n_tokens long"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    sized = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return with_token_counts(sized).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
