"""Corpus operators against brute-force versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from cohortflow.llm import licenses, packing, personal_data, search, simhash, substrings
from cohortflow.llm.classifier import TERMS, fit_latent, fit_quality, score_quality
from cohortflow.llm.mixing import mix_sources, take_copies
from cohortflow.llm.quality_rules import quality_rules
from cohortflow.llm.tokens import WordEncoder
from cohortflow.session import scratch_dir

WORDS = ["alder", "Birch,", "cedar", "daß", "élan", "fir.", "ginkgo", "hazel", "ivy", "juniper"]
# Extra columns carry names that the operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, symbol string, node long"


def tokenizer_file() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(300)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    passage = prose(rng, 60)
    found: dict[int, str | None] = {0: None, 1: "", 2: " \t\n ", 3: "one", 4: "tie " * 90, 5: passage, 6: passage}
    found[7] = prose(rng, 3000)
    for i in range(8, 40):
        middle = f"\n{passage} " if i % 4 == 0 else " "
        found[i] = prose(rng, rng.randrange(1, 120)) + middle + prose(rng, rng.randrange(1, 90))
    found[40] = found[7].replace("cedar1 ", "cedar2 ", 1)
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 3}" if i % 7 else None, 1, 0.5, "x", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def test_word_ids_equal_the_tokenizers(texts):
    from tokenizers import Tokenizer

    path = tokenizer_file()
    whole, encoder = Tokenizer.from_file(path), WordEncoder(open(path, encoding="utf-8").read())
    odd = ["It's <|endoftext|> A<|endoftext|>b", "ΑΣ Σ İ ½ 漢字 é É x y", "12,5% -- 'S 's!! a_b"]
    for text in [*odd, *(t or "" for t in texts.values())]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_packing_loses_nothing(docs, none, texts):
    from tokenizers import Tokenizer

    path = tokenizer_file()
    layout = packing.pack_documents(docs, path, sequence_tokens=256, pieces_per_task=40).cache()
    rows = layout.collect()
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    assert len(places) <= 1.1 * sum(r.length for r in rows) / 256 + 2
    ids = {r.sequence_id: r.ids for r in packing.sequence_ids(docs, layout, path).collect()}
    whole = Tokenizer.from_file(path)
    for i, text in texts.items():
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        got = [x for r in own for x in ids[r.sequence_id][r.offset : r.offset + r.length]]
        assert got == [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r.length == 256 for r in own[:-1])
    assert packing.pack_documents(none, path).count() == 0


def test_best_fit_takes_the_fullest_bin():
    bins, offsets, used = packing.best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert bins.tolist() == [0, 1, 0, 1, 1] and offsets.tolist() == [0, 0, 6, 5, 8] and used.tolist() == [10, 10]


def fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(docs, none, texts):
    bits = {i: fingerprint(t) for i, t in texts.items()}
    component = {i: i for i in bits}
    for _ in bits:
        for a in bits:
            component[a] = min(component[b] for b in bits if (bits[a] ^ bits[b]).bit_count() <= 2)
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (bits[i], component[i]) for i in bits}
    assert component[6] == 5 and component[2] == 0
    assert simhash.near_duplicates(none).count() == 0


def test_links_in_tiles_equal_all_pairs(spark):
    rng = random.Random(2)
    start = [rng.getrandbits(64) for _ in range(30)]
    near = [s ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 5))) for s in start for _ in range(6)]
    bits = sorted({x - (1 << 64) if x >> 63 else x for x in start + near})
    firsts = spark.createDataFrame(list(enumerate(bits)), "doc_id long, fingerprint long")
    steps = simhash._steps(2)
    met = firsts.mapInArrow(lambda b: simhash._visits(b, steps), "tile long, fingerprint long, doc_id long, home boolean")
    met = met.repartition(3, "tile").sortWithinPartitions("tile", F.col("home").desc())
    links = met.mapInArrow(lambda b: simhash._compare(b, 2), "node long, root long")
    root = list(range(len(bits)))
    for _ in bits:
        root = [min(root[j] for j in range(len(bits)) if ((a ^ bits[j]) % (1 << 64)).bit_count() <= 2) for a in bits]
    found = {r.node: r.root for r in simhash.components(links).collect()}
    assert [found.get(i, i) for i in range(len(bits))] == root


def test_long_chains_are_one_component(spark):
    chain = spark.range(1, 400).selectExpr("id as node", "id - 1 as root")
    assert {r.root for r in simhash.components(chain).collect()} == {0}


@pytest.mark.parametrize("rounds", [0, 3])
def test_repeated_passages_equal_brute_force(docs, none, texts, rounds):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    seen = Counter(tuple(w[i : i + 12]) for w in words.values() for i in range(len(w) - 11))
    got = {r.doc_id: r for r in substrings.remove_repeats(docs, 12, rounds).collect()}
    for i, w in words.items():
        gone = {k for s in range(len(w) - 11) if seen[tuple(w[s : s + 12])] > 1 for k in range(s, s + 12)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].text) == (len(w), len(gone), kept)
    assert got[5].n_removed == 60
    assert substrings.remove_repeats(none).count() == 0


def test_frequent_symbols_are_spread_with_equal_results(spark, docs, monkeypatch):
    keyed = docs.select("text", F.xxhash64("doc_id", "text").alias("row_key"))
    plain = {tuple(r) for r in substrings.repeated_runs(keyed, 12).collect()}
    frequent = substrings.frequent_symbols(keyed, 12, 3, share=0.002, every=1)
    assert 0 < len(frequent) <= 500
    monkeypatch.setattr(substrings, "frequent_symbols", lambda *_: frequent)
    covered = lambda runs: {(key, at) for key, start, stop in runs for at in range(start, stop)}
    assert covered(tuple(r) for r in substrings.repeated_runs(keyed, 12).collect()) == covered(plain)


def test_thousands_of_repeated_rows_share_their_runs(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(1, text)] * 3000 + [(2, text + " end"), (3, text[::-1])]
    found = substrings.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(6)).collect()
    assert Counter((r.doc_id, r.n_removed, r.text) for r in found) == {(1, 50, ""): 3000, (2, 50, "end"): 1, (3, 0, text[::-1]): 1}


def test_search_equals_all_products(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=4).round(1)]) for i in range(300)]
    rows += [(300 + i, list(rows[0][1])) for i in range(9)]  # ties
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0]), (902, [float("nan")] * 4), (903, [float("inf")] * 4)]
    table = spark.createDataFrame(rows + odd, "vec_id long, e array<double>")
    vectors = search.floored(table, "e")
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows}
    got = search.nearest(vectors, vectors.where("vec_id % 50 = 0"), 5, part_rows=100, block_rows=16).collect()
    expected = set()
    for q in range(0, 301, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert search.nearest(vectors.where("false"), vectors, 5).count() == 0


def test_mix_reaches_its_targets(docs, none, texts):
    rows = mix_sources(docs).collect()
    again = mix_sources(docs.repartition(7)).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, again), key=str)
    sizes: Counter = Counter()
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").split()) and r.taken <= 2 * r.size
        sizes[r.source] += r.size
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, open_, target = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        share = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * sizes[s]}
        target |= {s: 2 * sizes[s] for s in full} if full else share
        left -= sum(2 * sizes[s] for s in full)
        open_ = open_ - full if full else set()
    for name in names:
        own = [r for r in rows if r.source == name]
        assert own[0].target == pytest.approx(target[name])
        assert abs(sum(r.taken for r in own) - target[name]) <= max(r.size for r in own) + 1
    assert take_copies(docs, mix_sources(docs)).count() == sum(r.copies for r in rows)
    assert mix_sources(none).count() == 0


def test_stages_tell_rows_apart_without_unique_ids(spark):
    rng = random.Random(3)
    copied, other = prose(rng, 80), prose(rng, 80)
    rows = [(1, copied), (1, copied), (2, copied), (None, copied), (None, other), (None, other)]
    rows += [(7, prose(rng, 80)) for _ in range(20)] + [(None, prose(rng, 80)) for _ in range(20)]
    table = spark.createDataFrame([(*r, "a") for r in rows], "doc_id long, text string, source string").repartition(3)
    left = corpus_pipeline.one_of_each(spark, table, "").collect()
    assert Counter(r.text for r in left) == Counter({text for _, text in rows})
    assert [r.doc_id for r in left if r.text == copied] == [1]
    mixed = [r.text for r in corpus_pipeline.mixed(spark, table, "").collect()]
    held, taken = Counter(text for _, text in rows), Counter(mixed)
    assert abs(len(mixed) - 1.5 * len(rows)) <= 1 and all(taken[text] <= 2 * n for text, n in held.items())


def test_stages_keep_columns_that_are_called_like_their_own(spark):
    schema = "doc_id long, text string, source string, score string, predicted string, accepted string, row string, _copies string"
    rows = [(i, f"text {i}", "a", "s", "p", "a", "r", "c") for i in range(20)]
    table = spark.createDataFrame(rows, schema)
    everything = {corpus_pipeline.good_quality: 20, corpus_pipeline.one_of_each: 20, corpus_pipeline.mixed: 30}
    labels = spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, quality int")
    folder = scratch_dir(spark, "labels")
    labels.write.parquet(f"{folder}/labels.parquet")
    for stage, count in everything.items():
        left = stage(spark, table, folder)
        assert left.columns == table.columns and left.count() == count
        assert {tuple(r)[2:] for r in left.collect()} == {rows[0][2:]}


def test_one_text_is_learnt_from_for_each_label(spark):
    texts = [(1, "the same id many times")] * 500 + [(1, "and once more"), (2, "another")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    model = fit_quality(docs, spark.createDataFrame([(1, 1), (2, 0), (2, 0)], "doc_id long, quality int"))
    # One text of each id, and the good one again with random letters.
    assert sorted(model.labels) == [0, 0, 1]


def test_classifier_on_labels_held_out(spark, none):
    rng = random.Random(1)
    rows = []
    for i in range(300):
        text = prose(rng, 80)
        rows.append((i, text if i % 3 else text.upper().replace(" ", "!! "), int(i % 3 > 0)))
    rows.append((300, None, None))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_quality(table.select("doc_id", "text"), table.where("doc_id < 200").select("doc_id", "quality"))
    scored = {r.doc_id: r for r in score_quality(table, model).collect()}
    assert all(scored[i].predicted == int(i % 3 > 0) for i in range(200, 300)) and 0 <= scored[300].score <= 1
    unlabelled = fit_quality(table.select("doc_id", "text"), table.where("false").select("doc_id", "quality"))
    assert score_quality(none, unlabelled).count() == 0


def test_letters_in_random_order_are_no_good_text(spark):
    rng = random.Random(2)
    words = "the of and river bridge winter market under children opened again letter small garden evening".split()
    page = lambda: " ".join(rng.choice(words) for _ in range(rng.randrange(60, 120))) + "."
    # Made-up junk: good pages with every letter replaced at random.
    spoilt = lambda: re.sub("[a-z]", lambda _: chr(97 + rng.randrange(26)), page())
    good, junk = [(i, page()) for i in range(120)], [(200 + i, spoilt()) for i in range(20)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string")
    model = fit_quality(docs, spark.createDataFrame([(i, 1) for i in range(100)], "doc_id long, quality int"))
    accepted = {r.doc_id for r in score_quality(docs, model).collect() if r.predicted}
    assert accepted == {i for i, _ in good}
    assert model.share == 1


def test_votes_equal_those_of_all_neighbours():
    rng = np.random.default_rng(8)
    counts = rng.poisson(0.4, (90, TERMS)).astype(np.float32)
    labels = rng.integers(0, 2, 60).astype(float)
    model = fit_latent(counts[:60], labels, dimensions=8)
    for vector, score in zip(model.latent(counts[60:]), model.scores(counts[60:])):
        near = sorted(((float(vector @ known), label) for known, label in zip(model.vectors, labels)), reverse=True)[:7]
        weights = [max(likeness, 0) for likeness, _ in near]
        assert score == pytest.approx(sum(w * label for w, (_, label) in zip(weights, near)) / sum(weights), abs=1e-4)


def test_outliers_go_and_clean_texts_stay(spark, none):
    rng = random.Random(4)
    clean = [(i, prose(rng, 150), "en", "a" if i % 2 else None) for i in range(80)]
    junk = [(100 + i, prose(rng, 150).replace(" ", "&&& "), "en", "a") for i in range(8)]
    short = [(200, None, None, None), (201, "too short", "en", "a"), (202, "again and again " * 40, "en", "a")]
    table = spark.createDataFrame(clean + junk + short, "doc_id long, text string, lang string, source string")
    rows = {r.doc_id: r for r in quality_rules(table).collect()}
    assert all(rows[i].kept for i, *_ in clean) and not any(rows[i].kept for i, *_ in junk + short)
    assert [rows[i].base_failed for i in (200, 201, 202, 100)] == [True, True, True, False]
    assert quality_rules(none).count() == 0


def test_junk_does_not_hide_in_large_shares_or_small_groups(spark):
    rng = random.Random(9)
    page = lambda: prose(rng, rng.randrange(100, 200))
    spoilt = lambda: page().replace(" ", "&&& ")  # made-up junk
    copied, liked = spoilt(), page()
    clean = [(i, page(), "en", "abc"[i % 3]) for i in range(240)] + [(i, liked, "en", "d") for i in range(240, 400)]
    clean += [(400 + i, page(), "en", "d") for i in range(60)] + [(470, page(), "en", "tiny")]
    junk = [(500 + i, copied, "en", "a") for i in range(150)] + [(700 + i, spoilt(), "en", "b") for i in range(50)]
    junk += [(800, spoilt(), "en", "small"), (801, spoilt(), "en", "tiny")]
    table = spark.createDataFrame(clean + junk, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality_rules(table).collect() if r.kept}
    assert kept == {i for i, *_ in clean}


def test_licence_notices(spark, none):
    lines = {
        1: "Code. Licensed under the Apache License, Version 2.0!", 2: "mit der License", 3: None, 4: "(CC BY-NC 4.0) cc by",
        5: "GNU General Public License, version 3", 6: "All rights. Reserved: all rights reserved",
    }
    table = spark.createDataFrame(list(lines.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.scan_licences(table).collect()}
    assert {i: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for i, r in got.items()} == {
        1: (9, 0, None, None, ""), 2: (3, 0, None, None, ""), 3: (0, 0, None, None, ""), 4: (7, 2, 0, 5, "cc-by"),
        5: (6, 1, 1, 1, "gpl"), 6: (6, 2, 0, 3, "reserved"),
    }
    assert got[1].labels == "apache-2.0" and got[2].score == 0
    assert licenses.scan_licences(none).count() == 0


def test_every_notice_of_a_document_is_found(spark):
    every = " Some code. ".join(text or phrase for _, phrase, text in licenses.NOTICES)
    mit = next(text for _, phrase, text in licenses.NOTICES if phrase.startswith("permission"))
    lines = [(1, every), (2, f"{mit}. Licensed under CC BY-NC 4.0"), (3, f"Licensed under the Apache License, Version 2.0. {mit}")]
    table = spark.createDataFrame([*lines, *((i, "a plain text") for i in range(4, 30))], "doc_id long, text string")
    got = {r.doc_id: set(r.labels.split(",")) for r in licenses.scan_licences(table).collect()}
    assert got[1] == {label for label, _, _ in licenses.NOTICES} | {"cc-by", "gpl"}
    assert got[2] == {"mit", "cc-by", "cc-by-nc-4.0"} and got[3] == {"mit", "apache-2.0"}


def test_personal_data(spark, none):
    # Made-up addresses and numbers.
    text = "É ann.lee@mail.example.com, 192.0.2.17 999.1.1.1 4111 1111 1111 1111\t+1 (555) 010-0199 198.51.100.4 (555) 010-0123."
    fixed = personal_data.pattern_spans(text)
    assert [(k, text[a:b]) for k, a, b in fixed] == [
        ("email", "ann.lee@mail.example.com"), ("ip", "192.0.2.17"), ("ip", "198.51.100.4"),
    ]  # the digit before the card number, and the address after the phone number, spoil their patterns
    table = spark.createDataFrame([(1, text), (2, None), (3, "nothing here"), (4, "on 2024-01-12")], "doc_id long, text string")
    model = personal_data.fit_spans(table)
    got = {r.doc_id: r for r in personal_data.personal_data(table, model).collect()}
    spans = {tuple(s.split(":")) for s in got[1].spans.split(",")}
    assert {(k, str(a), str(b)) for k, a, b in fixed} <= spans and len(spans) > len(fixed)
    assert got[1].n_ip == 2 and [got[i].spans for i in (2, 3, 4)] == ["", "", ""]
    clean = {r.doc_id: r.text for r in personal_data.redact(table, model).collect()}
    assert clean[1].startswith("É <email>, <ip>") and "4111" not in clean[1] and clean[2] is None
    assert personal_data.personal_data(none, model).count() == 0


def test_no_part_of_overlapping_spans_stays(spark):
    # Made-up addresses and numbers that run into each other.
    lines = ["call +1 555 010 0199 4711john.longer@mail.example.com now", "from 192.0.2.4 111 1111 1111 1111 paid"]
    table = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    # The fixed patterns alone, without what a model would add.
    clean = {r.doc_id: r.text for r in personal_data.redact(table, personal_data.SpanModel()).collect()}
    assert clean == {0: "call <email> now", 1: "from <card> paid"}
    spans = [("ip", 0, 5), ("card", 3, 12), ("phone", 12, 14), ("email", 20, 22)]
    assert personal_data.merged(spans[::-1]) == [("card", 0, 12), ("phone", 12, 14), ("email", 20, 22)]


def test_overlapping_spans_equal_all_pairs():
    rng = random.Random(8)
    apart = lambda a, b: a[2] <= b[1] or a[1] >= b[2]
    for _ in range(50):
        spans = [("ip", a, a + rng.randrange(1, 9)) for a in (rng.randrange(60) for _ in range(20))]
        kept = []
        for span in sorted(spans, key=lambda s: (s[1] - s[2], s[1])):
            kept += [span] if all(apart(span, k) for k in kept) else []
        assert personal_data.apart(spans) == sorted(kept, key=lambda s: s[1])
        few, others = spans[:4], spans[4:]
        assert personal_data.clear_of(others, few) == [s for s in others if all(apart(s, f) for f in few)]
    assert personal_data.clear_of(spans, []) == spans


# Openings of well-known licences and notices, as they stand in source files.
LICENCE_TEXTS = [
    ("apache-2.0", "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/"),
    ("apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'),
    ("mit", "MIT License\n\nCopyright (c) 2021 Somebody"),
    ("mit", "# SPDX-License-Identifier: MIT"),
    ("mit", "This library is released under the very liberal MIT License."),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice"),
    ("cc-by-sa-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("gpl-3.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation, either "
                "version 3 of the License, or (at your option) any later version."),
    ("bsd", "Redistribution and use in source and binary forms, with or without any modification, are permitted provided "
            "that all of the following conditions are met:"),
    ("gpl-2.0", "// SPDX-License-Identifier: GPL-2.0-only"),
]
FREE_OF_LICENCES = [
    "The apache tribe, version of events and license plates.", "She went to MIT and got a driving license.",
    "Permission to use the copy room is granted.", "version 3 of the manual", "The license of either version 3 or 2",
    "public domain software", "Creative people share attribution in common",
]


def test_common_licences_are_found_and_other_texts_are_not(spark):
    texts = [text for _, text in LICENCE_TEXTS] + FREE_OF_LICENCES
    around = [f"Some words before. {text} And some after it." for text in texts]
    table = spark.createDataFrame([*enumerate(texts + around)], "doc_id long, text string")
    got = {r.doc_id: set(filter(None, r.labels.split(","))) - {"gpl", "cc-by"} for r in licenses.scan_licences(table).collect()}
    expected = [{label} for label, _ in LICENCE_TEXTS] + [set()] * len(FREE_OF_LICENCES)
    assert [got[i] for i in range(len(got))] == expected * 2


def test_fixed_licence_phrases_equal_brute_force(spark):
    rng = random.Random(12)
    pieces = ["cc", "by", "CC-BY", "general", "Public", "license", "all", "Rights", "reserved", "x", "é", "12", "cc by", ""]
    marks = [" ", "-", ". ", "\n", "'", "/"]
    texts = ["".join(rng.choice(pieces) + rng.choice(marks) for _ in range(rng.randrange(40))) for _ in range(400)]
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    for r in licenses.scan_licences(table).collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [
            (i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
