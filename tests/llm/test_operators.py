"""Corpus operators against brute force, public libraries and exact round trips on small odd tables."""

import hashlib
import os
import random
import re
import struct
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ecglake.llm import (
    byte_pairs, fingerprints, host_rules, language, licences, mixing, near_copies, quality, token_files, warc)
from ecglake.llm import text as tx
from ecglake.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, score double"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_rows():
    """Invented texts: random words, copies with changed words, repeated lines and rows, nulls and a very long text."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeéß漢XYZ#'9") for _ in range(rng.randint(1, 9)))
    base = [word() for _ in range(120)]
    texts = [None, "", " \n\t ", "two words", "two  words", "It's  a\n\n test 12 　x\x85y", "A b c d e f", "a B C d E f", "x " * 30_000]
    for k in range(25):
        copy = list(base)
        for _ in range(k % 9):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy) + "\nsame line\nsame line")
    texts += [" ".join(word() for _ in range(rng.randint(1, 90))) for _ in range(30)]
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, 0.5) for i, t in enumerate(texts)]
    return [*rows, rows[12], (None, "text without id", "en", "s0", None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_pairs_equal_the_public_encoder(docs, rows):
    import tiktoken

    path = tokenizer("byte_bpe_50k.tiktoken")
    public = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.read_ranks(path), special_tokens={})
    got = byte_pairs.decode(byte_pairs.encode(docs, path), path).select("doc_id", "text", "ids", "decoded").collect()
    assert len(got) == len(rows)
    for r in got:
        ids = public.encode_ordinary(r.text or "")
        assert bytes(r.ids) == struct.pack(f"<{len(ids)}I", *ids)
        assert bytes(r.decoded).decode() == (r.text or "")


def test_token_files_round_trip(spark, docs, rows):
    from tokenizers import Tokenizer

    public = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    manifest = token_files.write_sequences(docs, tokenizer("word_bpe_49k.json"), new_work_dir(spark, "test"), 2, length=64, rows=4)
    got = sorted(token_files.read_documents(manifest).collect(), key=lambda r: r.start)
    at = 0
    for r, (doc_id, text, *_) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")), strict=True):
        ids = [*public.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.doc_id, r.start, r.n_tokens) == (doc_id, at, len(ids))
        assert r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        at += len(ids)
    ids, mask = token_files.read_sequence(manifest.where("n_tokens > 64").first().path, 0)
    assert len(ids) == len(mask) == 64 and mask.all()


def test_slices_encode_like_their_texts():
    with open(tokenizer("word_bpe_49k.json"), "rb") as source:
        loaded = token_files._tokenizer(source.read())
    texts = pa.array([f"Text {i} of a Row, with \u20ac{i}!" * (i % 5) for i in range(64)], pa.string())
    for at in range(0, 64, 4):
        ids, bounds = token_files.encode_words(tx.texts_of(texts[at:]), loaded)
        for i, text in enumerate(texts[at:].to_pylist()):
            assert ids[bounds[i]:bounds[i + 1]].tolist() == loaded.encode(text, add_special_tokens=False).ids


def measures(text):
    words, text = WORD.findall(text or ""), text or ""
    grams = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if grams[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_brute_force(docs, rows):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = host_rules.measure(docs).select("doc_id", *names).collect()
    assert Counter(map(tuple, got)) == Counter((r[0], *measures(r[1])) for r in rows)


def test_a_bad_host_loses_its_good_documents(spark):
    rows = [(i, "bad" if i < 40 else f"good{i % 4}", i < 38) for i in range(200)] + [(200, None, False)]
    measured = spark.createDataFrame(rows, "doc_id long, host string, base_failed boolean")
    kept = {r.doc_id for r in host_rules.judge(measured, "host").where("kept").collect()}
    assert kept == set(range(40, 201))


def test_a_small_host_is_judged_by_what_is_usual(spark):
    """Made-up hosts, most with one document, whose failure rates follow a beta distribution of mean 0.1 and strength 12."""
    rng = random.Random(5)
    rows = [("small", True), ("small", True), ("small", False)]
    for k in range(6000):
        rate = rng.betavariate(1.2, 10.8)
        rows += [(f"h{k}", rng.random() < rate) for _ in range(1 if k % 2 else rng.randint(2, 12))]
    measured = spark.createDataFrame(rows, "host string, base_failed boolean")
    rate = host_rules.host_rates(measured, "host").where("host = 'small'").first().rate
    assert rate == pytest.approx((2 + 1.2) / (3 + 12), abs=0.04)
    assert host_rules.judge(measured, "host").where("host = 'small' and kept").count() == 1


@pytest.mark.parametrize("failed", [[], [False], [True, True], [False, True]])
def test_hosts_that_tell_nothing_get_the_common_rate(spark, failed):
    measured = spark.createDataFrame(list(enumerate(failed)), "host long, base_failed boolean")
    assert [r.rate for r in host_rules.host_rates(measured, "host").collect()] == [sum(failed) / len(failed) for _ in failed]


def test_fingerprints_add_up_and_compare(docs, rows):
    got = {r.doc_id: r for r in fingerprints.compare_edits(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).collect()}
    texts = {r[0]: r[1] or "" for r in rows if r[0] is not None}
    for k, text in texts.items():
        edit = text[: len(text) - len(text) // 4] + texts[(k + 1) % len(texts)][: len(text) // 4]
        assert got[k].edited_sha256 == hashlib.sha256(edit.encode()).hexdigest()
        assert 0 <= got[k].near_edited <= 1 and 0 <= got[k].near_next <= 1
    assert got[1].fingerprint == got[0].fingerprint != got[3].fingerprint
    import pyarrow as pa
    one, two = (fingerprints.fingerprints(pa.array([t], pa.large_string())) for t in ("a b c\nd e", "d e\na b c"))
    assert (one == two).all()


def test_a_run_repeated_very_often_counts_in_full():
    import pyarrow as pa
    rest = " ".join(f"w{k}" for k in range(15_000))
    one, two = (fingerprints.fingerprints(pa.array([t], pa.large_string())) for t in ("x " * 60_000, "x " * 45_000 + rest))
    assert fingerprints.likeness(one, two)[0] == pytest.approx(0.96, abs=0.01)


def test_mix_meets_its_targets(docs, rows):
    sized = docs.withColumn("size", tx.word_count(F.col("text")))
    got = mixing.mix(sized).cache()
    assert got.count() == len(rows)
    by_source = got.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("own")).collect()
    assert sum(r.target for r in by_source) == pytest.approx(sum(len(WORD.findall(r[1] or "")) for r in rows))
    assert all(abs(r.taken - r.target) <= 1 and r.target <= 3 * r.own for r in by_source)
    again = mixing.mix(sized.repartition(7)).select("doc_id", "taken").collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got.select("doc_id", "taken").collect()))


def test_licences_survive_new_spelling(spark):
    mit = (licences.TEXTS / "MIT.txt").read_text()
    changed = mit.upper().replace("<YEAR>", "1999").replace(",", " ;")
    rows = [(0, changed), (1, "prose\nReleased under the MIT Licence!\nmore"), (2, None), (3, mit + "one more word")]
    got = {r.doc_id: r for r in licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0].licence == "MIT" and got[1].notices == ["MIT"]
    assert [got[k].licence for k in (1, 2, 3)] == [None] * 3


def test_only_the_copyright_statement_is_removed(spark):
    """Made-up holders; what follows a statement on its line stays."""
    mit = (licences.TEXTS / "MIT.txt").read_text()
    one_line = " ".join(mit.split())
    lines = {
        "Copyright (c) 2020 John Q. Public, Foo Inc. and others. All rights reserved.": "",
        "© 2019-2021 Foo GmbH": "",
        "Copyright The Foo Authors": "",
        "(c) 2021 X. Licensed under the Apache License, Version 2.0.": "licensed under the apache license version 2 0",
        "Copyright 2021 Foo Ltd. The weather is fine.": "the weather is fine",
        "(c) You must retain all notices": "c you must retain all notices",
        "COPYRIGHT HOLDERS BE LIABLE": "copyright holders be liable",
    }
    got = spark.createDataFrame(list(lines.items()), "line string, expected string").select("line", "expected", licences.canonical(F.col("line")).alias("got"))
    assert [r for r in got.collect() if r.got != r.expected] == []
    holders = ["Copyright (c) 2020 X.", "Copyright (c) 2020 Foo Bar", "Copyright 2020, Foo, Inc. All rights reserved."]
    rows = [(one_line.replace("Copyright (c) <year> <copyright holders>", h),) for h in holders]
    assert [r.licence for r in licences.scan(spark.createDataFrame(rows, "text string")).collect()] == ["MIT"] * 3


LICENCES = (
    "0BSD Apache-2.0 Artistic-1.0-Perl BSD-2-Clause BSD-3-Clause BSL-1.0 CC-BY-SA-4.0 CC0-1.0 GFDL-1.2-only GFDL-1.3-only GPL-1.0-only "
    "GPL-2.0-only GPL-3.0-only ISC LGPL-2.0-only LGPL-2.1-only LGPL-3.0-only MIT MPL-1.1 MPL-2.0 NCSA OFL-1.1 Unlicense Zlib"
).split()


@pytest.fixture(scope="module")
def found_licences(spark):
    """Licences found for each full text with Windows line ends and indented, on one line, and with a word added."""
    rows = []
    for path in licences.TEXTS.glob("*.txt"):
        text = path.read_text("utf-8")
        rows += [(path.stem, 0, "\r\n".join(f"   {line}" for line in text.splitlines())), (path.stem, 1, " ".join(text.split())), (path.stem, 2, text + "\nmore")]
    found = licences.scan(spark.createDataFrame(rows, "name string, k int, text string")).collect()
    return {(r.name, r.k): r.licence for r in found}


@pytest.mark.parametrize("name", LICENCES)
def test_full_licence_text_is_found(found_licences, name):
    assert [found_licences.get((name, k)) for k in range(3)] == [name, name, None]


def test_usual_copies_of_a_licence_are_found(spark):
    """Made-up holders in BSD terms, another title, an old address and terms without the guide to their use."""
    read = lambda name: (licences.TEXTS / f"{name}.txt").read_text("utf-8")
    gpl = re.sub(r"51 Franklin Street, Fifth Floor, Boston, MA\s+02110-1301", "59 Temple Place, Suite 330, Boston, MA 02111-1307", read("GPL-2.0-only"))
    rows = [
        ("BSD-3-Clause", re.sub(r"the copyright holder nor", "Foo Bar nor", read("BSD-3-Clause")).replace("COPYRIGHT HOLDERS AND", "REGENTS AND")),
        ("MIT", read("MIT").replace("MIT License", "The MIT License (MIT)")),
        ("GPL-2.0-only", gpl),
        ("Apache-2.0", read("Apache-2.0").split("END OF TERMS")[0]),
    ]
    got = licences.scan(spark.createDataFrame(rows, "expected string, text string")).collect()
    assert [r.expected for r in got if r.licence != r.expected] == []


NOTICES = {
    '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except in compliance': ["Apache-2.0"],
    "The ASF licenses this file to You under the Apache License, Version 2.0": ["Apache-2.0"],
    " * This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n"
    " * the Free Software Foundation; either version 2 of the License, or\n * (at your option) any later version.": ["GPL-2.0-or-later"],
    "modify it under the terms of the GNU General Public License version 2 as\npublished by the Free Software Foundation.": ["GPL-2.0-only"],
    "modify it under the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.": ["LGPL-2.1-or-later"],
    "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0-only"],
    "It is released under version 3 of the GNU Affero General Public License.": ["AGPL-3.0-only"],
    "Distributed under GPLv2+.": ["GPL-2.0-or-later"],
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": ["MPL-2.0"],
    "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": ["CC-BY-NC-SA-4.0"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0", "MIT"],
    "// SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) OR bsd-3-clause */": ["BSD-3-Clause", "GPL-2.0-or-later"],
    "Put an SPDX-License-Identifier: line in every file. It was published by the MIT Press, under pressure.": [],
}


def test_standard_notices_are_found(spark):
    rows = [(text, f"prose\n{text}\nmore prose", names) for text, names in NOTICES.items()]
    got = licences.scan(spark.createDataFrame(rows, "notice string, text string, expected array<string>")).collect()
    assert [(r.notice, r.notices) for r in got if r.notices != r.expected] == []


def test_near_copies_equal_brute_force(docs, rows):
    sets = []
    for _, text, *_ in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    low = {}
    for (key, *_), g in zip(rows, group, strict=True):
        if key is not None:
            low[g] = min(key, low.get(g, key))
    expected = Counter((r[0], len(s), low.get(g)) for r, s, g in zip(rows, sets, group, strict=True))
    assert Counter(map(tuple, near_copies.link(docs).collect())) == expected


@pytest.mark.parametrize("copies", [30, 90])
def test_long_lists_of_near_copies_are_linked(spark, copies):
    """Chains of copies, each a little further from the first, so that the pivot alone can't link them."""
    words = [f"w{i}" for i in range(8 * copies)]
    rows = [(k, " ".join([f"n{i}" for i in range(4 * k)] + words[4 * k:])) for k in range(copies)]
    got = near_copies.link(spark.createDataFrame(rows, "doc_id long, text string")).select("component_id").distinct().collect()
    assert [r[0] for r in got] == [0]


def test_long_lists_hold_sets_of_all_sizes(spark):
    """Texts that share a long passage: each is similar only to those of about its length."""
    rng = random.Random(4)
    shared = [f"w{i}" for i in range(100)]
    rows = [(k, " ".join(shared + [f"v{i}" for i in range(k)])) for k in range(0, 600, 4)]
    rows += [(k + 1000, " ".join(shared + [f"{rng.random()}" for i in range(k)])) for k in range(100, 600, 10)]
    sets = {k: {tuple(words[i:i + 5]) for i in range(len(words) - 4)} for k, words in ((k, t.split()) for k, t in rows)}
    root = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert {r.doc_id: r.component_id for r in near_copies.link(docs).collect()} == root


@pytest.mark.parametrize("limit", [1, 7, 30, 1000])
def test_parts_of_a_long_text_hold_each_run_of_words_once(limit):
    import numpy as np

    for text in ("", "  ", "a b", "one two three four five six seven  ", " a bb  ccc dddddddddddddd e f g h i j k l   ", "x" * 90):
        parts = [bytes(p).decode().split() for p in tx.overlapping_parts(np.frombuffer(text.encode(), np.uint8), 3, limit)]
        runs = lambda words: [words[i : i + 3] for i in range(max(len(words) > 0, len(words) - 2))]
        assert [r for p in parts for r in runs(p)] == runs(text.split())


def test_archives_round_trip(spark):
    big = "ü" * 400_000
    rows = [(1, "http://a/ b", big), (5, None, big), (3, "u", "small"), (4, "u", "small"), (6, "u", None), (None, "u", "x" * 1000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    records = warc.with_revisits(warc.digested(pages, "page_id", "html"))
    archives = warc.write_archives(warc.chunked(records, 1000), new_work_dir(spark, "test"))
    chunks = warc.read_archives(archives, chunk_bytes=5000).collect()
    last = {r.page_id: r for r in chunks if r["last"]}
    assert len(last) == len(rows)
    for key, _, html in rows:
        data = (html or "").encode()
        assert (last[key].payload_bytes, last[key].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert last[key].refers_to == (5 if key == 1 else None)
    whole = sorted((r.chunk, bytes(r.data)) for r in chunks if r.page_id == 5)
    assert b"".join(data for _, data in whole).decode() == big and len(whole) > 100


def test_words_sum_over_all_segmentations():
    """Words of any length against the plain sum in exact fractions, with made-up pieces of up to 25 bytes."""
    import math
    from fractions import Fraction

    import numpy as np
    import pyarrow as pa

    rng = random.Random(8)
    piece = lambda n: "".join(rng.choice("ab é") for _ in range(n)).encode()
    pieces = sorted({piece(n) for n in [*range(1, 13)] * 6 + [20, 22]} | {bytes([b]) for b in range(256)})
    model = language.PieceUnigrams(pieces)
    words = pa.array([" a", " é", " ab b", *(" " + piece(n).decode() for n in (3, 7, 8, 9, 24, 25, 40, 64, 90, 700))], pa.large_string())
    model.fit({"x": (words.slice(0, 6), np.arange(1, 7)), "y": (words.slice(2, 6), np.ones(6, int))})
    sums = {p: language._hash_sums(np.frombuffer(p, np.uint8)) for p in pieces}
    weight = {p: model.weights[model._pieces(sums[p], np.array([0]), np.array([len(p)]))[0]] for p in pieces}
    got = model.word_scores(words)
    for word, logs in zip(words.to_pylist(), got, strict=True):
        data = word.encode()
        for k in range(2):
            total = [Fraction(1)]
            for end in range(1, len(data) + 1):
                total.append(sum(total[b] * Fraction(weight[data[b:end]][k]) for b in range(max(0, end - 44), end) if data[b:end] in weight))
            exact = math.log(total[-1].numerator) - math.log(total[-1].denominator)
            assert logs[k] == pytest.approx(exact, rel=1e-9)


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    spoken = language.predict_languages(spark, folder).where("held_out").join(docs, "doc_id")
    assert spoken.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rated = quality.score_documents(spark, folder).where("held_out").join(labels, "doc_id")
    assert rated.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_odd_and_empty_tables(spark, docs):
    """Null and blank texts, a table without rows, and columns that have the results' names."""
    model = language.train(docs, tokenizer("piece_bpe_32k.model"))
    spoken = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert spoken[0].lang_pred == spoken[2].lang_pred == "und" and spoken[3].lang_pred == "en"
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert language.identify(none, language.train(none, tokenizer("piece_bpe_32k.model"))).count() == 0
    assert quality.rate(docs, quality.train(docs, labels)).where("score between 0 and 1").count() == docs.count()
    assert near_copies.link(none).count() == 0
    assert mixing.mix(none.withColumn("size", F.lit(1).cast("long"))).count() == 0
    assert fingerprints.compare_edits(none).count() == 0
    assert host_rules.judge(host_rules.measure(none), "source").count() == 0
    assert licences.scan(none).count() == 0
    manifest = token_files.write_sequences(none, tokenizer("word_bpe_49k.json"), new_work_dir(spark, "test"), 2)
    assert token_files.read_documents(manifest).count() == 0


def test_one_copy_stays(docs):
    linked = near_copies.link(docs).where("doc_id is not null")
    expected = {r.component_id for r in linked.collect()}
    kept = [r.doc_id for r in near_copies.keep_one(docs).collect()]
    assert kept.count(None) == 1 and sorted(k for k in kept if k is not None) == sorted(expected)
