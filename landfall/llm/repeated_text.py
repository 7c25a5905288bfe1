"""Removes long byte strings that occur more than once in a corpus.

The work is a radix sort of text suffixes, most significant digit first, that stops at the
threshold depth. A digit here is a stretch of bytes:

1. Of each window of threshold length only the suffix at its anchor takes part (see
   ``byte_windows``); equal windows have equal anchors, so nothing is missed. The first digit is the
   64-byte gram at the anchor. A suffix alone in its group leaves the sort.
2. The second digit is everything the anchor's windows cover. Where a group has one value of it,
   all its windows are repeated.
3. Groups that still differ are split by the next digit: the 68 bytes before the gram for windows that
   reach so far back, and the 68 bytes after it for the others. What is left together is told apart window
   by window, over the full depth: a small group in one task, a crowded one by counting a digest per window.

All counts use partial aggregation, and equal surroundings go on as one, so neither copies of a passage nor
texts that share one in different surroundings meet in one task, however many there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.arrow_text import schema_with, text_buffer
from landfall.llm.byte_windows import GRAM, anchor_runs
from landfall.session import checkpoint_root

WINDOW = 200
CROWDED = 4000
"""Most surroundings with one digit that a task compares by itself; it holds about 22 KB for each."""

_RUNS = "id long, text_key int, gram long, shape long, run long"
"""``run`` packs where a run starts (upper bits), its windows and its anchor's place (a byte each)."""


def _unpacked(run: str = "run") -> tuple[Column, Column, Column]:
    """Start, number of windows and anchor's place of a packed run."""
    return tuple(F.expr(f"int({e})") for e in (f"shiftright({run}, 16)", f"shiftright({run}, 8) & 255", f"{run} & 255"))

_RANGES = "gram long, shape long, low int, high int"


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Drops every byte covered by a ``window``-byte string that also starts anywhere else.

    ``documents`` has ``doc_id`` (integer) and ``text``. All rows and columns stay; added are
    ``kept`` (binary, the remaining bytes joined), ``n_removed`` and ``n_spans`` (maximal removed
    runs). Strings are judged on the input, overlaps count and matches never cross texts. A null text
    is empty. Repeated rows are texts of their own, so two copies of a long row both end up empty. An
    input column named like an added one is replaced.
    """
    checkpoint_root(documents.sparkSession)
    added = ("kept", "n_removed", "n_spans")
    texts = documents.drop(*added).withColumn("_text_key", F.hash("text"))
    runs = texts.select("doc_id", "_text_key", "text").mapInArrow(_runs_of(window), _RUNS)
    grams = (
        runs.groupBy("gram")
        .agg(F.count("*").alias("n"), F.min("shape").alias("low"), F.max("shape").alias("high"))
        .where("n > 1")
        .select("gram", (F.col("low") == F.col("high")).alias("settled"))
    )
    shared = runs.join(grams, "gram").checkpoint()
    start, windows, _ = _unpacked()
    alike = shared.where("settled").select("id", "text_key", start.alias("start"), (start + windows + window - 1).alias("end"))
    spans = alike.unionByName(_partly_repeated(shared.where("not settled"), texts, window))
    per_text = spans.groupBy(F.col("id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.collect_set(F.struct("start", "end")).alias("_spans")
    )
    joined = texts.join(
        per_text, texts.doc_id.eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key")), "left"
    ).drop("_id", "_key", "_text_key")
    return joined.mapInArrow(_cut, schema_with(joined.drop("_spans"), "kept binary, n_removed long, n_spans long"))


def _runs_of(window: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(2))
            found = anchor_runs(data, offsets, window)
            rows = pa.array(found["text"])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(rows).cast(pa.int64()),
                    batch.column(1).take(rows),
                    pa.array(found["gram"]),
                    pa.array(found["shape"]),
                    pa.array(found["start"] << 16 | found["last"] - found["start"] + 1 << 8 | found["place"]),
                ],
                names=["id", "text_key", "gram", "shape", "run"],
            )

    return runs


def _partly_repeated(runs: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Spans of the windows that occur again, for runs whose gram has several surroundings."""
    shapes = runs.groupBy("gram", "shape").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "text_key", "run")).alias("at")
    )
    half = (window - GRAM) // 2
    start, windows, place = _unpacked()
    first, count, _ = _unpacked("at.run")
    stretches = (
        texts.select("doc_id", "_text_key", "text")
        .join(shapes, F.col("doc_id").eqNullSafe(F.col("at.id")) & (F.col("_text_key") == F.col("at.text_key")))
        .select(
            "gram", "shape", "n", "at.run",
            F.substring(F.col("text").cast("binary"), first + 1, count + window - 1).alias("bytes"),
        )
        .checkpoint()
    )
    before = stretches.where(place >= half).select("*", (place - half).alias("_from"), F.lit(False).alias("after"))
    after = stretches.where(place - windows + 1 < half).select("*", place.alias("_from"), F.lit(True).alias("after"))
    digits = before.unionByName(after).withColumn("digit", F.xxhash64(F.substring("bytes", F.col("_from") + 1, F.lit(GRAM + half)), "after"))
    digits = digits.select("digit", "gram", "shape", "n", place.alias("place"), "after", "bytes")
    crowded = digits.groupBy("digit").count().where(F.col("count") > CROWDED).select("digit")
    again = (
        digits.join(crowded, "digit", "left_anti")
        .repartition("digit")
        .sortWithinPartitions("digit")
        .mapInArrow(_windows_again(window, half), _RANGES)
        .unionByName(_counted_again(digits.join(crowded, "digit", "left_semi"), window, half))
    )
    return runs.join(again, ["gram", "shape"]).select(
        "id", "text_key", (start + F.col("low")).alias("start"), (start + F.col("high") + window).alias("end")
    )


def _counted_again(digits: DataFrame, window: int, half: int) -> DataFrame:
    """The ranges of windows that another stretch holds too, by counting digests of all windows."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, gram, shape, n, place, after, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                at = _own_windows(place, after, len(data) - window + 1, half)
                found = [hashlib.blake2b(data[i : i + window], digest_size=16, salt=b"%d" % (place - i)).digest() for i in at]
                columns = [pa.array(found, pa.binary()), *(pa.array([v] * len(at), pa.int64()) for v in (gram, shape, n)), pa.array(at, pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, names=["digest", "gram", "shape", "n", "at"])

    windows = digits.mapInArrow(digests, "digest binary, gram long, shape long, n long, at int")
    repeated = windows.groupBy("digest").agg(F.sum("n").alias("n")).where("n > 1").select("digest")
    starts = windows.join(repeated, "digest", "left_semi").groupBy("gram", "shape").agg(F.collect_set("at").alias("starts"))

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns), strict=True)
            yield _ranges([(gram, shape, *r) for gram, shape, found in rows for r in _joined(found)])

    return starts.mapInArrow(ranges, _RANGES)


def _own_windows(place: int, after: bool, count: int, half: int) -> range:
    """Which of a stretch's ``count`` windows are told apart by the digit after the gram, or by the one before it."""
    turn = max(0, place - half + 1)
    return range(turn, count) if after else range(min(turn, count))


def _joined(found: set[int] | list[int]) -> list[tuple[int, int]]:
    """First and last of each run of neighbouring numbers."""
    starts = np.sort(np.fromiter(found, np.int64, len(found)))
    pieces = np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1) if len(starts) else []
    return [(int(p[0]), int(p[-1])) for p in pieces]


def _windows_again(window: int, half: int):
    """For stretches sorted by digit, the ranges of windows that another stretch holds too."""

    def resolve(rows: list[tuple]) -> list[tuple]:
        if len(rows) == 1 and rows[0][3] == 1:
            return []
        first: dict[tuple[int, bytes], int] = {}
        repeated = [set(range(len(r[6]) - window + 1)) if r[3] > 1 else set() for r in rows]
        for k, (_, _, _, _, place, after, data) in enumerate(rows):
            for i in _own_windows(place, after, len(data) - window + 1, half):
                other = first.setdefault((place - i, data[i : i + window]), k)
                if other != k:
                    repeated[k].add(i)
                    repeated[other].add(i + rows[other][4] - place)
        return [(row[1], row[2], *r) for row, found in zip(rows, repeated, strict=True) for r in _joined(found)]

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[tuple] = []
        for batch in batches:
            found = []
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if group and row[0] != group[0][0]:
                    found += resolve(group)
                    group = []
                group.append(row)
            yield _ranges(found)
        yield _ranges(resolve(group) if group else [])

    return windows


def _ranges(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"gram": pa.int64(), "shape": pa.int64(), "low": pa.int32(), "high": pa.int32()}
    columns = zip(*rows, strict=True) if rows else [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], names=list(kinds))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.schema.names
        data, offsets = text_buffer(batch.column(names.index("text")))
        kept, removed, runs = [], [], []
        for i, spans in enumerate(batch.column(names.index("_spans"))):
            text, gone, n, at, parts = data[offsets[i] : offsets[i + 1]], 0, 0, 0, []
            for span in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                if span[0] > at or not n:
                    parts.append(text[at : span[0]])
                    n, gone, at = n + 1, gone + span[1] - span[0], span[1]
                elif span[1] > at:
                    gone, at = gone + span[1] - at, span[1]
            kept.append(b"".join(p.tobytes() for p in [*parts, text[at:]]))
            removed.append(gone)
            runs.append(n)
        columns = {n: batch.column(k) for k, n in enumerate(names) if n != "_spans"}
        yield pa.RecordBatch.from_pydict(
            columns | {"kept": pa.array(kept, pa.binary()), "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(runs, pa.int64())}
        )


def repeated_text_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is repeated elsewhere in 200-byte strings, and a digest of the rest."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(documents).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
