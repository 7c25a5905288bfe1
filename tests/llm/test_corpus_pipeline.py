import os

from pyspark.sql import functions as F

import corpus_pipeline
from landfall.llm.token_counts import VOCABULARY, count_tokens
from tests.llm.rows import SCHEMA, odd_documents


def test_further_columns_keep_their_values_whatever_their_names(spark):
    names = ("score", "kept", "replaced", "n_removed", "lang_pred", "component_id", "pieces")
    docs = spark.createDataFrame(odd_documents()[:-2], SCHEMA).drop("score").withColumns({n: F.concat(F.lit(n), "doc_id") for n in names})
    docs = docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "mine").otherwise(F.col("lang")))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        for row in docs.collect():
            assert [row[n] for n in names] == [f"{n}{row.doc_id}" for n in names], name
            assert row.lang == "mine" or row.doc_id % 2 and row.lang, name


def test_no_documents_pass_all_stages(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_each_stage_keeps_the_columns_and_the_last_packs_what_is_left(spark, tmp_path):
    rows = odd_documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, left = left.count(), stage(spark, left, str(tmp_path)).checkpoint()
        assert left.columns == docs.columns and 0 < left.count() <= before, name
    texts = {r.doc_id: r.text for r in left.collect()}
    assert len([i for i in (3, 25, 26) if i in texts]) == 1
    assert all(texts.values())
    file = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.agg({"length": "sum"}).first()[0] == sum(count_tokens(t, file) for t in texts.values())
