from hashlib import sha256

import pyarrow as pa
import pytest

from landfall.llm import fingerprints
from landfall.llm.fingerprints import digests, document_fingerprints, likenesses
from tests.llm.rows import odd_documents

SCHEMA = "slot string, doc_id long, text string, fingerprint string"


@pytest.fixture(scope="module")
def found(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("documents")
    rows = [("own", i, t, None) for i, t, *_ in odd_documents()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return document_fingerprints(spark, str(folder)).collect()


@pytest.mark.parametrize("stretch", [fingerprints.STRETCH, 1, 7])
def test_lengths_and_edited_texts(spark, tmp_path, monkeypatch, stretch):
    monkeypatch.setattr(fingerprints, "STRETCH", stretch)
    rows = [(i, t or "") for i, t, *_ in odd_documents()]
    spark.createDataFrame(rows[::-1], "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    rows.sort(key=lambda r: (r[0] is not None, *r))
    expected = []
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        edited = text[: len(text) - len(text) // 4] + following[: len(text) // 4]
        expected.append((str(doc_id), len(text), sha256(edited.encode()).hexdigest()))
    found = document_fingerprints(spark, str(tmp_path)).collect()
    assert sorted((str(r.doc_id), r.n_chars, r.edited_sha256) for r in found) == sorted(expected)
    digest = {text: d for (_, text), d in zip(rows, digests(pa.array([t for _, t in rows])).to_pylist())}
    following = {i: digest[t] for (i, _), (_, t) in zip(rows, rows[1:] + rows[:1])}
    for r in found:
        if r.doc_id != 5:  # this id has two rows
            assert r.near_next == likenesses(pa.array([r.fingerprint]), pa.array([following[r.doc_id]]))[0].as_py()


def test_edited_texts_stay_nearer_than_other_texts(found):
    texts = {i: t or "" for i, t, *_ in odd_documents()}
    prose = [r for r in found if len(set(texts[r.doc_id].split())) > 40]
    assert len(prose) > 15 and all(r.near_edited > 0.5 for r in prose)
    assert all(0 <= s <= 1 for r in found for s in (r.near_edited, r.near_next))
    unrelated = [r for r in prose if r.doc_id is not None and 0 < r.doc_id < 24]
    assert len(unrelated) > 15 and all(r.near_edited > r.near_next for r in unrelated)


def test_equal_texts_have_equal_digests_and_others_do_not(found):
    texts = {i: t or "" for i, t, *_ in odd_documents()}
    digests = {}
    for r in found:
        digests.setdefault(texts[r.doc_id], set()).add(r.fingerprint)
    assert all(len(d) == 1 and len(next(iter(d))) == 258 for d in digests.values())
    long_ones = [d for t, d in digests.items() if 30 < len(t) < 15000]  # the longest two differ in one character
    assert len(set(map(frozenset, long_ones))) == len(long_ones)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert document_fingerprints(spark, str(tmp_path)).collect() == []
