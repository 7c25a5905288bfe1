from hashlib import sha256
from zlib import crc32

from landfall.llm.merkle_manifest import document_manifest

COLUMNS = "note string, text string, n_chars int, root string, source string, doc_id long, lang string"


def _hash(text):
    return sha256(text.encode()).hexdigest()


def _leaf(row, text):
    values = (row["doc_id"], row["source"], row["lang"], row["n_chars"], text)
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(nodes):
    """Root, and for each node the hashes left and right of its way up."""
    ways, spots = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, spot in zip(ways, spots):
            first = spot // 3 * 3
            way.append((nodes[first:spot], nodes[spot + 1 : first + 3]))
        spots = [spot // 3 for spot in spots]
        nodes = [_hash("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], ways


def _expected(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row["source"], []).append(row)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        own = sorted(by_source[name], key=lambda r: (r["doc_id"] is not None, r["doc_id"], _leaf(r, r["text"])))
        trees.append((own, *_tree([_leaf(r, r["text"]) for r in own])))
    root, upper = _tree([subroot for _, subroot, _ in trees])
    found = []
    for (own, subroot, ways), above in zip(trees, upper):
        for row, way in zip(own, ways):
            text = row["text"]
            if text and row["doc_id"] is not None and crc32(str(row["doc_id"]).encode()) % 2 == 0:
                text = text.replace("\n", "")
            node, siblings = _leaf(row, text), ""
            for left, right in way + above:
                node = _hash("".join(left) + node + "".join(right))
                siblings += "".join(left + right)
            leaf = _leaf(row, row["text"])
            found.append((row["doc_id"], leaf, subroot, root, _hash(siblings), node, node == root))
    return found


def _found(spark, rows, folder):
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    return [tuple(r)[:7] for r in document_manifest(spark, str(folder)).collect()]


def _row(doc_id, source, text, lang="en"):
    return {"note": "x", "text": text, "n_chars": None if text is None else len(text), "root": "mine", "source": source,
            "doc_id": doc_id, "lang": lang}


def test_every_hash_and_proof_matches_a_plain_tree(spark, tmp_path):
    rows = [_row(i * 37 - 900, "big", f"line {i}\nend" if i % 3 else f"text {i}") for i in range(2500)]
    rows += [_row(i, s, t) for i, (s, t) in enumerate([(None, "a\n"), ("", "b"), ("é", None), ("z", ""), (None, "\n\n")])]
    rows += [_row(2**62, "far", "x"), _row(-(2**62), "far", "\n" * 9), _row(63, "far", "y"), _row(64, "far", "é" * 70000)]
    rows += [_row(7, "twice", "same"), _row(7, "twice", "other\n"), _row(7, "twice", "same"), _row(8, "twice", "z", None)]
    rows += [_row(None, "twice", "no id\n")]
    found = _found(spark, rows, tmp_path)
    key = lambda r: tuple(map(str, r))
    assert sorted(found, key=key) == sorted(_expected(rows), key=key)
    assert {r[-1] for r in found} == {True, False}


def test_a_lone_document_is_the_root_and_no_document_has_none(spark, tmp_path):
    (only,) = _found(spark, [_row(1, "s", "t")], tmp_path / "one")
    assert only[1] == only[2] == only[3] and only[4] == _hash("")
    assert _found(spark, [], tmp_path / "none") == []
