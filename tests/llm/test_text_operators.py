import collections
import hashlib
import os
import re
import time

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from landfall.llm import language_id, repeated_text
from landfall.llm.language_id import predict_language, train
from landfall.llm.license_scan import find_licenses
from landfall.llm.packing import bucket_bounds, pack
from landfall.llm.private_data import GIVEN_NAMES, KEY_SETTING, _given_name, _next_in_cycle, find_and_replace, replace_private_data
from landfall.llm.repeated_text import remove_repeats
from landfall.llm.sentence_pieces import decode_pieces, encode_pieces
from landfall.llm.simhash_dedup import near_duplicates
from landfall.llm.token_counts import count_tokens, with_token_counts
from tests.llm.rows import SCHEMA, odd_documents

KEY = b"made up for the tests"


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(odd_documents(), SCHEMA)


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("crowded", [repeated_text.CROWDED, 1])
def test_repeated_strings_are_removed_as_by_brute_force(documents, monkeypatch, crowded):
    monkeypatch.setattr(repeated_text, "CROWDED", crowded)
    texts = [(i, (t or "").encode()) for i, t, *_ in odd_documents()]
    seen = collections.Counter(t[i : i + 200] for _, t in texts for i in range(len(t) - 199))
    expected = collections.Counter()
    for doc_id, text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        expected[doc_id, sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()] += 1
    found = remove_repeats(documents).select("doc_id", "n_removed", "n_spans", F.sha2("kept", 256)).collect()
    assert collections.Counter(map(tuple, found)) == expected
    assert sum(r.n_removed > 0 for r in found) > 8


def _simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_simhash_groups_match_all_pairs(documents):
    rows = [(i, _simhash(t)) for i, t, *_ in odd_documents()]
    groups = [{j for j, b in enumerate(rows) if (a[1] ^ b[1]).bit_count() <= 2} for a in rows]
    changed = True
    while changed:
        grown = [set().union(*(groups[j] for j in g)) for g in groups]
        changed, groups = grown != groups, grown
    expected = collections.Counter(
        (i, np.uint64(p).astype(np.int64).item(), min(rows[j][0] for j in g if rows[j][0] is not None) if any(rows[j][0] is not None for j in g) else None)
        for (i, p), g in zip(rows, groups, strict=True)
    )
    assert collections.Counter(map(tuple, near_duplicates(documents).collect())) == expected


@pytest.mark.parametrize(("chunk", "overlap"), [(7, 2), (40, 9), (1 << 16, 512)])
def test_spliced_token_counts_equal_the_library(chunk, overlap):
    file = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    texts = [t or "" for _, t, *_ in odd_documents()] + ["a<|endoftext|> b  <|endoftext|>c", "it's  \n\n ok", "!" * 99]
    assert [count_tokens(t, file, chunk, overlap) for t in texts] == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_token_counts_keep_rows_and_columns(documents):
    found = with_token_counts(documents.withColumn("n_tokens", F.lit("old")))
    assert found.columns == [*documents.columns, "n_tokens"]
    assert found.count() == documents.count()
    assert found.where("text is null").first().n_tokens == 0


def test_pieces_equal_the_library_and_decode_to_the_text(documents):
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    for row in decode_pieces(encode_pieces(documents)).collect():
        assert row.pieces == library.encode(row.text or "")
        assert row.decoded == (row.text or "")
    for row in encode_pieces(documents, decode=True).collect():
        assert row.decoded == (row.text or "")


def test_surrogates_are_distinct_consistent_and_of_the_same_format():
    # Made up for the test, like all personal data and secrets here.
    text = (
        "Write jo.lee@mail.example.com or JO.LEE@MAIL.EXAMPLE.COM, call +1 (516) 555-0142, card 4755 5757 0290 2891, "
        'host 10.20.30.40, token = "0641917ea4e9feb9cda83477b57ac2654884f485", Maria Stone and Иван Петров.'
    )
    fresh, kinds = find_and_replace(text, KEY)
    assert kinds == {"email": 2, "phone": 1, "card": 1, "ip": 1, "secret": 1, "person": 2}
    for original in ("jo.lee", "555-0142", "5757", "10.20.30.40", "0641917e", "Maria", "Stone", "Петров"):
        assert original.lower() not in fresh.lower()
    first, second = re.findall(r"\S+@\S+\.com", fresh, re.I)
    assert second.lower() == first and re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}, card \d{4} \d{4} \d{4} \d{4},", fresh)
    assert find_and_replace(text, KEY)[0] == fresh != find_and_replace(text, b"other")[0]
    for size in (2, 3, 10, 77):
        images = [_next_in_cycle(i, size, KEY) for i in range(size)]
        assert sorted(images) == list(range(size)) and all(i != n for i, n in enumerate(images))


@pytest.mark.parametrize(
    ("text", "secret"),
    [
        # Made up for the test.
        ("password          = hunter2secret", "hunter2secret"),
        ("AWS_SECRET_ACCESS_KEY=wJalr/XUtnFEMIK7MDENG+bPx", "wJalr"),
        ("password: P@ssw0rd!", "ssw0rd"),
        ('"db_password_prod" : "two words 99"', "words"),
        ("apiKey='ab#cd#ef#12'", "ab#cd"),
        ("token=abc:me@host.example", "abc"),
    ],
)
def test_secrets_are_replaced_whatever_their_name_spacing_and_symbols(text, secret):
    fresh, kinds = find_and_replace(text, KEY)
    assert kinds == {"secret": 1} and secret not in fresh and len(fresh) == len(text)
    assert re.split("[=:]", fresh)[0] == re.split("[=:]", text)[0]


def test_people_are_found_by_name_title_and_introduction():
    # Made up for the test.
    text = (
        "Yesterday Elizabeth Turner met Mehmet Yilmaz and Priya Sharma. Dr. Okonkwo wrote to Maria L. Stone; Ms Stone answered. "
        "My name is Xochitl Quispe. Later Turner and Priya left with Jan van der Berg and Sean O'Brien."
    )
    fresh, kinds = find_and_replace(text, KEY)
    for name in "Elizabeth Turner Mehmet Yilmaz Priya Sharma Okonkwo Maria Stone Xochitl Quispe Berg Brien".split():
        assert name not in fresh, name
    assert kinds == {"person": 11}
    surname = re.search(r"L\. (\w+); Ms (\w+) answered", fresh)
    assert surname[1] == surname[2]
    assert re.search(r"Yesterday \w+ (\w+) met", fresh)[1] == re.search(r"Later (\w+) and", fresh)[1]


def test_words_that_only_resemble_names_of_secrets_stay():
    text = "The monkey: a primate. Turkey: population. One key: patience. max_tokens=4096"
    assert find_and_replace(text, KEY) == (text, {})


def test_further_numbers_keep_their_format():
    # Made up for the test.
    text = "SSN 536-90-4399, IBAN DE89 3704 0044 0532 0130 00, host 2001:db8::8a2e:370:7334; at 12:30:45 call std::move(a::b) :: done"
    fresh, kinds = find_and_replace(text, KEY)
    assert kinds == {"social": 1, "account": 1, "ip": 1} and fresh.endswith("; at 12:30:45 call std::move(a::b) :: done")
    assert re.match(r"SSN \d{3}-\d{2}-\d{4}, IBAN DE\d{2} \d{4} \d{4} \d{4} \d{4} \d{2}, host [0-9a-f:]+;", fresh)
    account = re.search(r"IBAN ([\dDE ]+),", fresh)[1].replace(" ", "")
    assert int(account[4:] + "1314" + account[2:4]) % 97 == 1 and "3704" not in account


def test_given_names_get_distinct_names_of_the_same_gender():
    for names in GIVEN_NAMES.values():
        fresh = [_given_name(n, KEY) for n in names]
        assert sorted(fresh) == names and all(a != b for a, b in zip(names, fresh))
    assert "Elizabeth" in GIVEN_NAMES["latin female"] and "Mehmet" in GIVEN_NAMES["latin male"] and "Илья" in GIVEN_NAMES["cyrillic male"]
    known = {n for names in GIVEN_NAMES.values() for n in names}
    unknown = [a + b + c for a in "BDFGHKLMNPRST" for b in "aeiou" for c in "bdfgklmnprstvz"]
    fresh = [_given_name(n, KEY) for n in unknown if n not in known]
    assert len(set(fresh)) == len(fresh) and not known & set(fresh)
    assert _given_name("MARIA", KEY) == _given_name("Maria", KEY).upper()


def test_the_key_comes_from_the_session_or_is_new(spark):
    # Made up for the test.
    rows = spark.createDataFrame([("write to jo.lee@mail.example.com",)], "text string")
    one, other = (replace_private_data(rows).first().text for _ in range(2))
    assert one != other
    spark.conf.set(KEY_SETTING, "from the settings")
    try:
        one, other = (replace_private_data(rows).first().text for _ in range(2))
    finally:
        spark.conf.unset(KEY_SETTING)
    assert one == other == find_and_replace("write to jo.lee@mail.example.com", b"from the settings")[0]


@pytest.mark.parametrize(
    "text",
    [
        # Made up for the test.
        "a" * 1_000_000 + " jo@mail.example.com", "0123456789abcdef" * 60_000, "7" * 1_000_000, "1." * 400_000,
        " ".join(f"user{i}@mail.example.com" for i in range(20_000)), "token=" + "aB3" * 300_000, "secret" * 100_000,
        "Maria Stone and " * 30_000,
    ],
    ids=["word", "hexadecimal", "digits", "points", "addresses", "long secret", "names of secrets", "people"],
)
def test_long_texts_take_time_in_proportion(text):
    begun = time.process_time()
    fresh, _ = find_and_replace(text, KEY)
    assert len(fresh) > len(text) / 2 and time.process_time() - begun < 30


def test_long_texts_without_a_place_to_cut_are_encoded(spark):
    letters = "".join(chr(0x4E00 + i * 7919 % 20000) for i in range(100_000))
    texts = [letters, " " * 1_200_000, "a\n" + " " * 60_000 + "b", "word" * 60_000, "x ▁ ▁▁y▁ z"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    counts = {r.doc_id: r.n_tokens for r in with_token_counts(table).collect()}
    assert counts == {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    pieces = {r.doc_id: r.pieces for r in encode_pieces(table.where("doc_id <> 1")).collect()}
    assert pieces == {i: model.encode(t) for i, t in enumerate(texts) if i != 1}


def test_licenses_are_found_anywhere_in_a_very_long_text(spark):
    filler = "some words that say nothing about terms " * 20_000
    rows = [(1, "Released under the MIT License. " * 10_000), (2, filler + "Licensed under the Apache License, Version 2.0. " + filler)]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license, r.containment) for r in found) == [(1, "MIT", 1.0), (2, "Apache-2.0", 1.0)]
    assert {r.doc_id: r.word for r in found}[1] == 0


def test_texts_without_private_data_stay(documents):
    found = replace_private_data(documents)
    assert collections.Counter((r.doc_id, r.text) for r in found.collect()) == collections.Counter(r[:2] for r in odd_documents())


def test_packing_keeps_every_token_and_fills_batches(documents):
    found = pack(documents, F.octet_length("text"), context=500, buckets=4, batch_tokens=2000).toPandas()
    assert found["length"].sum() == sum(len((t or "").encode()) for _, t, *_ in odd_documents())
    assert (found["length"] <= found["bucket_length"]).all() and found["bucket_length"].nunique() == 4
    for (bound, _), batch in found.groupby(["bucket_length", "batch"]):
        assert sorted(batch["slot"]) == list(range(len(batch))) and len(batch) * bound <= max(2000, bound)


def test_bucket_bounds_are_optimal():
    lengths, counts = np.array([1, 2, 5, 6, 9, 20]), np.array([9, 1, 4, 7, 2, 1])

    def padding(bounds):
        return sum(c * min(b - n for b in bounds if b >= n) for n, c in zip(lengths, counts, strict=True))

    best = min(padding([a, b, 20]) for a in lengths[:5] for b in lengths[:5])
    assert padding(bucket_bounds(lengths, counts, 3)) == best


def test_license_notices_are_found_in_any_case_and_place(spark):
    filler = "some words that say nothing about terms " * 30
    rows = [
        (1, filler + "Licensed under the Apache License, Version 2.0. " + filler),
        (2, "RELEASED!! UNDER!! THE!! MIT!! LICENSE!!"),
        (3, filler + "released under the mit"),
        (4, None), (5, ""), (2, "Released under the MIT License."),
        (6, "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions hold"),
    ]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "Apache-2.0"), (2, "MIT"), (6, "BSD")} and len(found) == 3


def test_common_licenses_are_told_apart(spark):
    gnu = "under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License"
    texts = {
        "GPL-3.0": gnu.format("General", 3), "LGPL-3.0": gnu.format("Lesser General", 3), "AGPL-3.0": gnu.format("Affero General", 3),
        "GPL-2.0": gnu.format("General", 2), "LGPL-2.1": gnu.format("Lesser General", 2.1),
        "ISC": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
        "EPL-2.0": "are made available under the terms of the Eclipse Public License 2.0 which is available at",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
        "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
        "CC0-1.0": "The author has waived all copyright and related or neighboring rights to this work.",
        "MIT": "in no event shall the authors or copyright holders be liable for any claim, damages or other liability",
    }
    rows = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    assert sorted((r.doc_id, r.license) for r in find_licenses(rows).collect()) == list(enumerate(texts))


def test_licenses_are_found_by_tag_short_form_and_later_section(spark):
    cases = [
        ("# SPDX-License-Identifier: MIT\nimport os", {"MIT"}),
        ("/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR BSD-3-Clause */", {"GPL-2.0", "BSD-3-Clause"}),
        ("SPDX-License-Identifier: LGPL-2.1+.", {"LGPL-2.1"}),
        ("SPDX-License-Identifier:\nSPDX-License-Identifier: \t Apache-2.0 AND MIT and more", {"Apache-2.0", "MIT"}),
        ("It is licensed under the terms of the MIT license.", {"MIT"}),
        ("Licensed under Apache License 2.0", {"Apache-2.0"}),
        ("b) You must cause any modified files to carry prominent notices stating that You changed the files; and", {"Apache-2.0"}),
        ("to link any covered work with a work licensed under version 3 of the GNU Affero General Public License into a single combined work, and", {"GPL-3.0"}),
        ("to link any covered work with a work licensed under version 3 of the GNU General Public License into a single combined work, and", set()),
        ("The license identifier is printed on the plate, under the terms of the contract.", set()),
    ]
    rows = [(i, text) for i, (text, _) in enumerate(cases)]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len({(r.doc_id, r.license) for r in found})
    assert [{r.license for r in found if r.doc_id == i} for i in range(len(cases))] == [names for _, names in cases]


def test_copies_take_no_place_in_the_language_sample(spark, monkeypatch):
    learned = []
    monkeypatch.setattr(language_id, "TRAINING_ROWS", 5)
    monkeypatch.setattr(language_id, "fit", lambda sets, labels: learned.extend(tuple(s) for s in sets))
    texts = [text for k in range(8) for text in ["word " + "abcdefgh"[k] * 4] * 50]
    train(spark.createDataFrame([(t, "en") for t in texts], "text string, lang string"))
    assert len(learned) == len(set(learned)) == 5


def test_every_language_can_be_predicted():
    rng = np.random.default_rng(2)
    alphabets = [rng.choice(np.arange(33, 250), 6, replace=False).astype(np.uint8) for _ in range(230)]
    seen = np.zeros(language_id._GRAMS, bool)

    def texts(n):
        return [language_id.gram_set(rng.choice(a, 60), seen) for a in alphabets for _ in range(n)]

    names = np.array([f"l{i:03}" for i in range(230)], object)
    model = language_id.fit(texts(3), np.repeat(names, 3))
    right = np.array(model.languages, object)[model.scores(texts(1)).argmax(1)] == names
    assert len(model.languages) == 230 and right.mean() > 0.95


def test_language_is_learned_and_unknown_where_there_is_no_letter(spark):
    english, german = "the house is on the hill and the river runs by", "das Haus steht auf dem Hügel und der Fluss fließt vorbei"
    rows = [(i, " ".join((english if i % 2 else german).split()[i % 5 :]), "en" if i % 2 else "de") for i in range(40)]
    model = train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([("the river and the house",), ("der Hügel und das Haus",), ("12 !",), (None,), ("",)], "text string")
    found = predict_language(asked, model).collect()
    assert [r.lang_pred for r in found] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in predict_language(asked, None).collect()} == {"und"}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert train(empty) is None
    results = [
        remove_repeats(empty), near_duplicates(empty), with_token_counts(empty), encode_pieces(empty), replace_private_data(empty),
        pack(empty, F.octet_length("text")), find_licenses(empty), predict_language(empty, None),
    ]
    assert [r.count() for r in results] == [0] * len(results)
