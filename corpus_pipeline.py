"""Turns raw documents into packed training sequences.

Stages, in order: keep texts with a language, keep one of each group of near-duplicates, cut out long
passages that occur more than once, replace personal data, and pack what is left. Each stage works on all
documents that the one before kept. Further columns keep their values through all stages but the last,
whatever their names are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.language_id import UNKNOWN, predict_language, train_on_documents
from landfall.llm.packing import pack_tokens
from landfall.llm.private_data import replace_private_data
from landfall.llm.repeated_text import remove_repeats
from landfall.llm.simhash_dedup import near_duplicates
from landfall.session import scratch_dir


def _set_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with its columns but ``doc_id`` and ``text`` under names that no operator uses."""
    return docs.toDF(*[name if name in ("doc_id", "text") else f"_input_{i}" for i, name in enumerate(docs.columns)])


def _as_before(changed: DataFrame, docs: DataFrame, **fresh: Column) -> DataFrame:
    """``changed`` with the columns of ``docs``, their own values in them but for the ``fresh`` ones."""
    names = zip(_set_apart(docs).columns, docs.columns)
    return changed.select(*[fresh.get(name, F.col(apart)).alias(name) for apart, name in names])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without a letter and null texts; fills in the language found where ``lang`` is null."""
    found = predict_language(_set_apart(docs), train_on_documents(docs)).where(F.col("lang_pred") != UNKNOWN)
    given = F.col(_set_apart(docs).columns[docs.columns.index("lang")])
    return _as_before(found, docs, lang=F.coalesce(given, F.col("lang_pred")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near-duplicates.

    Of rows that repeat both doc_id and text one stays. A null doc_id stays too: it cannot be told which
    row a group means by it.
    """
    surplus = near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(surplus, "doc_id", "left_anti").withColumn("_text_hash", F.xxhash64("text"))
    return kept.dropDuplicates(["doc_id", "_text_hash"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes every passage of 200 bytes or more that occurs more than once; emptied documents go.

    Where a cut splits a character, the rest of that character goes too.
    """
    whole = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")
    text = F.when(F.col("n_removed") > 0, whole).otherwise(F.col("text"))
    return _with_text(docs, remove_repeats(_set_apart(docs)).withColumn("text", text).where("n_removed = 0 or text <> ''"))


def disguise_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts surrogates in place of personal data and secrets; a null text stays null."""
    return _with_text(docs, replace_private_data(_set_apart(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assigns all documents to padded batches by their tokens; a null or empty text is one empty piece."""
    return pack_tokens(docs)


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs`` and, where there is such a column, the new text length."""
    length = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return _as_before(changed, docs, **length)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("private_data", disguise_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written to the shared scratch folder."""
    folder = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
