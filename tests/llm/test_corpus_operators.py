"""The corpus operators on small rows, against brute force, round trips and held-out accuracy.

All texts, numbers and insults here are made up for the tests.
"""

from __future__ import annotations

import os
import itertools
import re
import time
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forecourt.llm import (components, decontamination, jobs, language, licences, mixing, near_duplicates, pseudonyms,
                           quality_rules, sequences, toxicity)

DOCS = "doc_id long, text string, lang string, source string"


def prose(seed: int, count: int, vocabulary: int = 5000) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"w{n}" for n in rng.integers(0, vocabulary, count))


def word_list(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


ODD_TEXTS = [None, "", " \n\t ", "one", "one two", "Ünï çødé \x85 x\xa0y", "a b c d e f g h i j " * 300]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, blanks, short and long texts, repeated texts, and columns named like those of the results."""
    rows = [(i, t, None, None, "x", 1) for i, t in enumerate(ODD_TEXTS * 2)]
    return spark.createDataFrame(rows, f"{DOCS}, words string, text_x int").withColumnRenamed("text_x", "n_words")


def test_components_joins_chains(spark):
    edges = [(i, i + 1) for i in range(20, 60)] + [(5, 3), (3, 5), (4, 4)]
    got = dict(components.components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**{i: 20 for i in range(21, 61)}, 5: 3}


def families() -> dict[int, str | None]:
    """Texts with copies whose words are changed by growing amounts, so similarities lie on both sides of 0.8."""
    rng, texts = np.random.default_rng(3), dict(enumerate(ODD_TEXTS * 2))
    for family in range(12):
        words = prose(family, 80).split()
        for copy in range(14):
            changed = list(words)
            for at in rng.choice(80, copy % 10, replace=False):
                changed[at] = f"new{rng.integers(1000)}"
            texts[100 + family * 20 + copy] = " ".join(changed)
    return texts


@pytest.mark.parametrize("block", [4, 256])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "MEMBERS_PER_BLOCK", block)
    monkeypatch.setattr(near_duplicates, "SIGNATURES_PER_BLOCK", 4 * block)
    texts = families()
    sets = {}
    for i, text in texts.items():
        words = word_list(text.lower() if text else text)
        sets[i] = set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} if words else set()
    group = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, 2).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


def test_texts_with_single_values_in_common_are_not_compared(spark):
    # Every signature shares one value with each of 32 others, and two signatures share fifteen.
    rows = [(i, [1000 * k + min(i, i ^ (k + 1)) for k in range(32)]) for i in range(64)]
    rows += [(100, list(range(-32, 0))), (101, list(range(-32, -17)) + list(range(-117, -100)))]
    stars = near_duplicates._stars(spark.createDataFrame(rows, "doc_id long, values array<int>"))
    assert [tuple(r) for r in stars.collect()] == [(100, 101)]


def test_benchmark_passages_tolerate_substitutions(spark):
    item = prose(1, 40)
    changed = item.split()
    for at in (7, 16, 25, 33):
        changed[at] = "other"
    texts = {1: f"{prose(2, 60)} {item.upper()} {prose(3, 50)}", 2: f"{prose(4, 9)}\n{' '.join(changed)}", 3: prose(5, 300),
             4: " ".join(item.split()[:10]), 5: None, 6: "", 7: " ".join(item.split()[5:])}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(9, item), (10, "too short"), (11, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.at_word for r in decontamination.benchmark_passages(docs.drop("item_id"), benchmark).collect()}
    assert got == {(1, 9): 60, (2, 9): 9, (7, 9): 0}
    assert {r.doc_id for r in decontamination.without_benchmark(docs, benchmark).collect()} == {3, 4, 5, 6}


def test_short_benchmark_items_match_word_for_word(spark):
    eight, five = prose(21, 8), prose(22, 5)
    changed = eight.replace(eight.split()[3], "other")
    texts = {1: f"{prose(23, 40)} {eight}", 2: f"{changed} {prose(24, 30)}", 3: five, 4: f"a {five.upper()} b", 5: "of the"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, eight), (2, five), (3, "of the"), (4, prose(25, 30))], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.at_word) for r in decontamination.benchmark_passages(docs, benchmark).collect()}
    assert got == {(1, 1, 40), (3, 2, 0), (4, 2, 1)}


def test_text_statistics_equal_brute_force(spark):
    texts = [*ODD_TEXTS, "a b c a b c a b c", "x y z\nx y z\n\nq\nq \nq", prose(1, 400, 6), "## | a$b <c>\r\na\r\na"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in quality_rules.text_statistics(docs).collect():
        text = texts[row.doc_id] or ""
        words, lines = word_list(text), [x for x in text.split("\n") if word_list(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in (i, i + 1, i + 2)}
        assert tuple(row)[1:] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                  len(lines) - len(set(lines)), len(inside))


def test_quality_rules_learn_a_threshold(spark):
    rows = [(i, prose(i, 70 + i % 50) + (" #$%" * (i % 7 + 1) if i % 3 == 0 else ""), int(i % 3 != 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    got = quality_rules.quality_verdicts(docs.drop("quality"), docs.select("doc_id", "quality"))
    assert {(r.doc_id, r.kept) for r in got.collect()} == {(i, q == 1) for i, _, q in rows}


def test_mix_reaches_weights_and_moves_shortages_to_siblings(spark):
    rows = [(i, "a", "x" if i % 2 else "y", 10) for i in range(400)] + [(1000 + i, "b", "x", 10) for i in range(400)] + [
        (2000 + i, "b", None, 10) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, top string, low string, size int")
    weights = {"top": {"a": 1.0, "b": 1.0}, "low": {"x": 1.0, "y": 1.0, "(none)": 1.0}}
    mix = mixing.mix_sources(docs, ["top", "low"], weights, share=0.5, epochs=2, tokens=F.col("size").cast("long"))
    got = {(r.top, r.low): r.taken for r in mix.groupBy("top", "low").agg(F.sum("taken_tokens").alias("taken")).collect()}
    # "b" has a half of 4025 tokens; its small branch gives all it has twice and the sibling takes the rest.
    assert got[("b", "(none)")] == 100
    assert abs(got[("b", "x")] - (2012.5 - 100)) <= 1
    assert abs(got[("a", "x")] - 1006.25) <= 1 and abs(got[("a", "y")] - 1006.25) <= 1
    reads = mix.groupBy("doc_id", "epoch").count()
    assert reads.where("count > 1").count() == 0


def test_mix_reads_values_without_a_weight_of_their_own(spark):
    rows = [(i, ("en", "it", None)[i % 3], 10) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, size int")
    mix = mixing.mix_sources(docs, ["lang"], {"lang": {"en": 0.5, None: 0.5}}, epochs=1, tokens=F.col("size").cast("long"))
    got = {r.lang: r.taken for r in mix.groupBy("lang").agg(F.sum("taken_tokens").alias("taken")).collect()}
    assert got == {"en": 750, "it": 375, "(none)": 375}
    assert {None} < set(jobs.MIX_WEIGHTS["lang"])


def test_mix_gives_no_budget_to_tokens_that_weigh_nothing(spark):
    rows = [(i, "a", "x" if i < 10 else "unread", 10) for i in range(200)] + [(1000 + i, "b", "x", 10) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, top string, low string, size int")
    mix = mixing.mix_sources(docs, ["top", "low"], {"low": {"x": 1.0}}, epochs=1, tokens=F.col("size").cast("long"))
    got = {r.top: r.taken for r in mix.groupBy("top").agg(F.sum("taken_tokens").alias("taken")).collect()}
    assert got == {"a": 100, "b": 1900}


def test_languages_are_told_apart(spark):
    parts = {"p": ["ka", "lo", "mi"], "q": ["str", "eng", "und"], "r": ["ção", "ões", "lh"]}
    rng = np.random.default_rng(1)
    rows = [(i, " ".join("".join(rng.choice(parts[lang], 3)) for _ in range(30)), lang)
            for i, lang in enumerate(sorted(parts) * 40)] + [(900, None, "p"), (901, "123 !", "q"), (902, "kalomi", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.identify_languages(docs, F.col("doc_id") % 4 != 2).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[:120])
    assert got[900].lang_pred == got[901].lang_pred == "und" and got[902].lang_pred == "p"
    assert got[2].held_out and not got[1].held_out and all(0 <= r.score <= 1 for r in got.values())


def test_toxicity_on_held_out_texts(spark):
    rows = [(i, prose(i, 40) + (" blarg snorkwit" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.select("doc_id", "toxic").where("doc_id % 2 = 0").unionAll(
        spark.createDataFrame([(3, None), (4, 0), (4, 0)], "doc_id long, toxic int"))
    got = {r.doc_id: r for r in toxicity.toxicity(docs.drop("toxic"), labels, F.col("doc_id") % 3 != 1).collect()}
    held = [(toxic, got[i].predicted) for i, _, toxic in rows if got[i].held_out]
    assert len(held) == 300 and sum(a == b for a, b in held) >= 297


def test_toxicity_learns_from_texts_outside_the_sample(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "MOST_UNLABELLED", 60)
    rows = [(i, prose(i, 40, 300) + (" blarg" if i % 5 == 0 else "")) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ids = [i for i, _ in rows if i % 5 == 0]
    features = toxicity.choose_features(docs, ids)
    vectors = toxicity.text_vectors(docs, features)
    theta = toxicity.learn(vectors, ids, len(features), 0.2)
    dense = np.zeros((len(rows), len(features)), np.float32)
    for i, r in enumerate(vectors.collect()):
        dense[i, np.frombuffer(r.places, np.uint16)] = np.frombuffer(r.counts, np.float16)
    loss, gradient = toxicity.whole_slope(vectors, theta)
    want_loss, want_gradient = toxicity.slope(dense, theta, 0.0)
    assert abs(loss - want_loss) < 1e-4 and np.allclose(gradient, want_gradient, atol=1e-4)
    got = {r.doc_id: r.score > 0.5 for r in toxicity.score(vectors, theta).collect()}
    assert got == {i: i % 5 == 0 for i, _ in rows}


def test_pseudonyms_keep_format_and_links(spark):
    text = ("Mail jo.doe7@mail.example.com on 2024-02-29 or 31/12/1999, call +1 (017) 555-7713, from 10.20.30.40; card "
            "4111 1111 1111 1111 or 4111111111111111, not 4111111111111112, 999.1.1.1 or version 2.0.")
    docs = spark.createDataFrame([(1, text), (2, "again 4111111111111111"), (3, None), (4, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(docs, b"key").collect()}
    new = got[1].text
    for secret in ("jo.doe7", "2024-02-29", "31/12/1999", "555-7713", "10.20.30.40", "4111 1111 1111 1111", "4111111111111111"):
        assert secret not in new
    for plain in ("4111111111111112", "999.1.1.1", "version 2.0"):
        assert plain in new
    card = got[2].text.split()[-1]
    assert card in new and pseudonyms.check_digit(card[:-1]) == card[-1]
    assert got[1].replaced == {"email": 1, "ip": 1, "date": 2, "phone": 1, "card": 2}
    assert got[3].text is None and got[4].text == ""


def test_long_secrets_change_in_every_part_and_very_long_values_pass():
    rng = np.random.default_rng(5)
    secret = "".join(rng.choice(list("0123456789abcdef"), 128))  # made up for the test
    new = pseudonyms.pseudonym("secret", secret, b"k")
    # One digit in sixteen stays by chance, in both halves.
    assert len(new) == 128 and all(sum(a == b for a, b in zip(secret[h], new[h])) < 14 for h in (slice(64), slice(64, 128)))
    for kind, value in (("secret", "a1" * 5000), ("email", "ab" * 50_000 + "@example.com")):
        long = pseudonyms.pseudonym(kind, value, b"k")
        assert len(long) == len(value) and long != value


def test_pseudonyms_of_accounts_phones_and_dotted_dates(spark):
    # Example numbers from public documentation, not real accounts or persons.
    text = ("IBAN DE89 3704 0044 0532 0130 00 or DE89370400440532013000, not DE00 3704 0044 0532 0130 00; "
            "Tel. +49 30 901820 or +4930901820, am 12.03.2024 und 3.4.2024; release 31.31.2024, +5 points")
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    got = pseudonyms.pseudonymise(docs, b"key").first()
    assert got.replaced == {"iban": 2, "phone": 2, "date": 2}
    for secret in ("0532 0130 00 or", "DE89370400440532013000", "901820", "12.03.2024", "3.4.2024"):
        assert secret not in got.text
    for plain in ("DE00 3704 0044 0532 0130 00", "31.31.2024", "+5 points"):
        assert plain in got.text
    one, two = re.findall(r"DE\d\d(?: ?\d{4}){4} ?\d\d", got.text)[:2]
    assert one.replace(" ", "") == two and pseudonyms.account_check("DE", two[4:]) == two[2:4]
    one, two = re.findall(r"\+49[ \d]+\d", got.text)
    assert one.replace(" ", "") == two


@pytest.mark.parametrize("radixes", [[5], [3, 4], [2, 5, 3], []])
def test_permutation_of_digits_is_one_to_one(radixes):
    every = list(itertools.product(*map(range, radixes)))
    assert sorted(tuple(pseudonyms.permute_digits(list(d), radixes, b"k", "t")) for d in every) == every


@pytest.mark.parametrize("size", [1, 2, 7, 100, 1000])
def test_permutation_is_one_to_one(size):
    assert sorted(pseudonyms.permute(i, size, b"k", "t") for i in range(size)) == list(range(size))


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/COPYING.txt", "Licensed under CC BY-NC 4.0."),
             (3, "a/x.py", "print"), (4, "a/b/c/d.py", None), (5, "e/f.py", "plain words"), (6, None, ""),
             (7, "a/b/own.py", "code\nLicensed under the Apache License, Version 2.0.\nmore"), (8, "a/bb/x", "the licence of birds")]
    got = {r.doc_id: (r.licence, r.found_in) for r in licences.licence_scan(
        spark.createDataFrame(files, "doc_id long, path string, text string")).collect()}
    assert got == {1: ("MIT", "file"), 2: ("CC-BY-NC-4.0", "file"), 3: ("MIT", "a"), 4: ("CC-BY-NC-4.0", "a/b"), 5: (None, None),
                   6: (None, None), 7: ("Apache-2.0", "file"), 8: ("MIT", "a")}


def test_wrapped_headers_and_licence_texts_are_told_apart(spark):
    gnu = ("/* This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU {} as\n"
           " * published by the Free Software Foundation, either version {} of the\n * License, or (at your option) any later "
           "version.\n */\nint x;")
    bsd = " ".join(licences.TEMPLATES["BSD-3-Clause"][2].split())
    third = bsd[bsd.index("3. Neither"):bsd.index("THIS SOFTWARE")]
    texts = {
        "MPL-2.0": "// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0. If a copy of the MPL "
                   "was not distributed with this\n// file, You can obtain one at the address below.",
        "LGPL-2.1": gnu.format("Lesser General Public License", "2.1"), "LGPL-3.0": gnu.format("Lesser General Public License", "3"),
        "AGPL-3.0": gnu.format("Affero General Public License", "3"), "GPL-3.0": gnu.format("General Public License", "3"),
        "GPL-2.0": gnu.format("General Public License", "2"), "MIT": "# SPDX-License-Identifier: MIT\nimport os",
        "BSD-3-Clause": f"Copyright 2020 A. Nobody\n{bsd} more", "BSD-2-Clause": f"Copyright 2020 A. Nobody\n{bsd.replace(third, '')} more",
        "Apache-2.0": "word " * 5000 + "Apache License\nVersion 2.0, January 2004" + " word" * 5000,
        None: "You need a licence to fish here, and permission of the owner. The licence costs ten pounds."}
    files = [(i, f"f{i}", text) for i, text in enumerate(texts.values())]
    got = licences.licence_scan(spark.createDataFrame(files, "doc_id long, path string, text string")).orderBy("doc_id").collect()
    assert [r.licence for r in got] == list(texts)


def test_sequences_round_trip(spark, odd, tmp_path):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        text = file.read()
    folder = f"file://{tmp_path}/sequences"
    files = sequences.write_sequences(odd, folder, text, 2, length=64)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in sequences.read_documents(spark, folder, files).collect()}
    tokenizer, start, every = Tokenizer.from_file(path), 0, []
    for i, one in enumerate(ODD_TEXTS * 2):
        ids = np.array([*tokenizer.encode(one or "", add_special_tokens=False).ids, 2], "<u4")
        assert got[i] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start, every = start + len(ids), [*every, ids]
    first = files.orderBy("part").first()
    ids, mask = sequences.sequence(folder, first.file, 0)
    assert len(ids) == len(mask) == 64 and list(ids[mask.to_numpy(zero_copy_only=False)]) == list(np.concatenate(every)[:min(64, first.n_tokens)])


def test_blocks_cover_sliced_columns():
    from forecourt.llm.text import blocks, words
    texts = pa.array(["zero", None, "One  two", "", "three"]).slice(1)
    found = [(b.first_row + int(r), int(h)) for b in blocks(texts, 4) for w in [words(b)] for r, h in zip(w.row, w.hash)]
    assert [row for row, _ in found] == [1, 1, 3]
