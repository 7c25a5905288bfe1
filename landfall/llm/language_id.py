"""Language identification with a string kernel.

The kernel of two texts is the number of byte n-grams (1 to 3 bytes) that both contain, over the
geometric mean of how many each contains. Nyström landmarks make it a finite feature map, on which one
ridge regression a language learns that language against the rest. Kernel, feature map and regression
are linear in a text's n-gram set, so training folds them into one weight a gram and language, and a
batch of texts is scored by one product of its gram sets with those weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.arrow_text import schema_with, text_buffer

TRAINING_ROWS = 400
"""Most different labelled texts that a language is learned from."""
LANDMARKS = 128
"""Landmarks spread over all sampled texts. Each language has one more."""
RIDGE = 1e-2
UNKNOWN = "und"
_HASHED = 1 << 16
_GRAMS = 256 + 2 * _HASHED


def gram_set(text: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Ids of the distinct byte 1-, 2- and 3-grams of a text. ``seen`` is scratch space, all False."""
    seen[text] = True
    if len(text) > 1:
        pairs = text[:-1].astype(np.uint32) << 8 | text[1:]
        seen[256 + pairs] = True
        triples = (pairs[:-1] << 8 | text[2:]) * np.uint32(2654435761) >> 16
        seen[256 + _HASHED + triples] = True
    found = np.flatnonzero(seen)
    seen[found] = False
    return found


@dataclass
class LanguageModel:
    """Languages with the weight of each n-gram (``_GRAMS`` by languages) and their offsets."""

    languages: list[str]
    weights: np.ndarray
    offsets: np.ndarray

    def scores(self, sets: list[np.ndarray]) -> np.ndarray:
        """Confidence from 0 to 1 per text and language."""
        sizes = np.array([len(s) for s in sets])
        sums = np.add.reduceat(self.weights[np.concatenate(sets)], np.append(0, sizes[:-1].cumsum()), axis=0)
        return np.clip((sums / np.sqrt(sizes)[:, None] + self.offsets + 1) / 2, 0, 1)


def fit(sets: list[np.ndarray], labels: np.ndarray) -> LanguageModel:
    """Kernel ridge regression of each language against the rest."""
    languages = sorted(set(labels))
    spread = np.linspace(0, len(sets) - 1, min(LANDMARKS, len(sets))).astype(int)
    marks = np.union1d(spread, np.unique(labels, return_index=True)[1])
    basis = np.zeros((_GRAMS, len(marks)), np.float32)
    for k, at in enumerate(marks):
        basis[sets[at], k] = 1 / np.sqrt(len(sets[at]))
    kernel = np.stack([basis[s].sum(0, dtype=np.float64) / np.sqrt(len(s)) for s in sets])
    values, vectors = np.linalg.eigh(kernel[marks])
    good = values > 1e-6 * values[-1]
    root = vectors[:, good] / np.sqrt(values[good])
    features = np.column_stack([kernel @ root, np.ones(len(sets))])
    targets = np.where(labels[:, None] == np.array(languages), 1.0, -1.0)
    penalty = RIDGE * np.eye(features.shape[1])
    penalty[-1, -1] = 1e-9
    solved = np.linalg.solve(features.T @ features + penalty, features.T @ targets)
    return LanguageModel(languages, (basis @ (root @ solved[:-1])).astype(np.float32), solved[-1])


def train(labelled: DataFrame) -> LanguageModel | None:
    """Learns from at most ``TRAINING_ROWS`` different values of ``text`` for each ``lang``; None without any.

    The texts are picked by their hash. Only their n-gram sets reach Spark's driver, whose size
    does not depend on the length of the texts.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    hashed = usable.select("lang", F.xxhash64("text").alias("pick"), "text")
    picks = (
        hashed.select("lang", "pick")
        .distinct()
        .withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("pick")))
        .where(F.col("n") <= TRAINING_ROWS)
    )
    chosen = (
        hashed.join(F.broadcast(picks.select("lang", "pick")), ["lang", "pick"])
        .dropDuplicates(["lang", "pick"])
        .select("lang", F.lower("text").alias("text"))
    )

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(_GRAMS, bool)
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            grams = [gram_set(data[a:b], seen).astype(np.int32) for a, b in zip(offsets, offsets[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(grams, pa.list_(pa.int32()))], names=["lang", "grams"])

    rows = chosen.select("lang", "text").mapInArrow(sets, "lang string, grams array<int>").toArrow().sort_by("lang")
    if not rows.num_rows:
        return None
    return fit([np.asarray(g.values) for g in rows.column("grams")], rows.column("lang").to_numpy(zero_copy_only=False))


def predict_language(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1) to each row, from the whole ``text`` alone.

    A null text and one without a letter get ``und`` and 0, as does every text if there is no model.
    Columns of these names are replaced; all other columns and rows stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    plain = documents.drop("lang_pred", "score")
    names = plain.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = shared.value, np.zeros(_GRAMS, bool)
        for batch in batches:
            data, offsets = text_buffer(batch.column(len(names)))
            languages = np.full(len(batch), UNKNOWN, object)
            scores = np.zeros(len(batch))
            known = np.flatnonzero(np.diff(offsets)) if model else []
            for at in range(0, len(known), 256):
                rows = known[at : at + 256]
                found = model.scores([gram_set(data[offsets[i] : offsets[i + 1]], seen) for i in rows])
                languages[rows] = np.array(model.languages, object)[found.argmax(1)]
                scores[rows] = found.max(1)
            columns = [*batch.columns[: len(names)], pa.array(languages, pa.string()), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "lang_pred", "score"])

    letters = F.when(F.col("text").rlike(r"\p{L}"), F.lower("text"))
    return plain.select("*", letters.alias("_lower_text")).mapInArrow(run, schema_with(plain, "lang_pred string, score double"))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a quarter of them, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def train_on_documents(documents: DataFrame) -> LanguageModel | None:
    return train(documents.where(F.crc32(F.col("doc_id").cast("string")) % 4 != 2))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = predict_language(documents.select("doc_id", "text"), train_on_documents(documents))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
