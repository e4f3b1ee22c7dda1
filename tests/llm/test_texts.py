"""Operators on whole texts, checked on small rows; all texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fxseries.llm import (
    bpe,
    language_id,
    license_scan,
    links,
    near_dedup,
    packing,
    quality_classifier,
    quality_rules,
)

ODD_TEXTS = [None, "", " \n\t", "a", "don't STOP's 'll 42 ½", "aaaaaa aaaaa hahahaha", "é é ÅÉ ΑΣ İ", "x\x1cy\x85z",
             "a<|endoftext|>b <|startoftext|>", "<|ENDOFTEXT|>", "日本語 한국어 👍🏽", "word " * 5000, "x" * 3000]


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def test_encoding_equals_the_tokenizer_library_and_decodes(rows):
    path = bpe.word_vocabulary()
    tokenizer = Tokenizer.from_file(path)
    df = rows([(i, t, "old") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, ids string")
    found = {r["doc_id"]: r for r in bpe.decode(bpe.encode(df, path), path).collect()}
    for i, text in enumerate(ODD_TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert found[i]["ids"] == ids
        assert found[i]["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_packing_places_every_token_once(rows):
    texts = [*ODD_TEXTS, *[words(random.Random(i), 30 * i) for i in range(1, 40)]]
    cut = packing.pieces(rows(list(enumerate(texts)), "doc_id long, text string"), bpe.word_vocabulary())
    packed = packing.pack(cut).toPandas().sort_values(["sequence_id", "offset"])
    per_sequence = packed.groupby("sequence_id")["length"]
    assert (packed["offset"] == per_sequence.cumsum() - packed["length"]).all()
    assert per_sequence.sum().max() <= packing.CAPACITY
    assert sorted(packed["sequence_id"].unique()) == list(range(packed["sequence_id"].nunique()))
    parts = packed.sort_values(["doc_id", "start"]).groupby("doc_id")
    tokenizer = Tokenizer.from_file(bpe.word_vocabulary())
    for doc_id, ids in parts["ids"].sum().items():
        expected = tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == [*expected, packing.END_ID]


def test_packing_of_no_documents(rows):
    empty = rows([], "doc_id long, text string")
    assert packing.pack(packing.pieces(empty, bpe.word_vocabulary())).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_plan_has_exactly_the_places_needed(seed):
    rng = np.random.default_rng(seed)
    demand = rng.integers(0, 200, 32) * (rng.random(32) < 0.7)
    patterns = packing.plan(demand)
    assert (sum(p * n for p, n in patterns) == demand).all()
    assert all((p * np.arange(1, 33)).sum() <= 32 for p, _ in patterns)
    assert sum(n for _, n in patterns) <= np.ceil((demand * np.arange(1, 33)).sum() / 32) * 1.1 + 32


def test_text_statistics_equal_a_plain_count():
    rng = random.Random(1)
    texts = [*ODD_TEXTS, *["".join(rng.choices("ab #*\n|", [5, 5, 6, 1, 1, 2, 1], k=rng.randint(1, 400)))
                           for _ in range(60)]]
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(tuple(found[i:i + 8]) for i in range(len(found) - 7))
        repeated = {i + k for i in range(len(found) - 7) if runs[tuple(found[i:i + 8])] > 1 for k in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = [len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")),
                    len(lines) - len(set(lines)), len(repeated)]
        assert quality_rules.text_statistics(text)[:5] == expected


def labelled_texts(n=240):
    """Plain sentences are good, shouted ones full of signs are bad."""
    rng = random.Random(3)
    for i in range(n):
        text = words(rng, 60)
        yield (i, text if i % 4 else re.sub(" ", "%% ", text.upper()), int(i % 4 > 0))


def test_quality_rules_reject_what_is_unlike_good_texts(rows):
    data = list(labelled_texts())
    docs = rows([(i, t) for i, t, _ in data] + [(1000, None), (1001, "few words"), (1002, "again " * 100)],
                "doc_id long, text string")
    labels = rows([(i, q) for i, _, q in data] + [(1001, None)], "doc_id long, quality int")
    judged = {r["doc_id"]: r for r in quality_rules.judge(quality_rules.with_statistics(docs), labels).collect()}
    right = sum(judged[i]["kept"] == bool(q) for i, _, q in data)
    assert right >= 0.97 * len(data)
    assert all(judged[i]["base_failed"] and not judged[i]["kept"] for i in (1000, 1001, 1002))


def test_quality_forest_learns_from_every_labelled_text(rows):
    # Made-up statistics: all good texts are alike but for the last one, which lies far out.
    n = 30_000
    shares = [f"cast(if(id = {n - 1}, 9, id % 7 / 7) as double) as {s}" for s in quality_rules.SHARES]
    spark = rows([(0,)], "id long").sparkSession
    described = spark.range(n).selectExpr(
        "id as doc_id", f"struct(100D as n_words, 0D as n_repeat_words, {', '.join(shares)}) as statistics")
    forest, _ = quality_rules.fit(described, spark.range(n).selectExpr("id as doc_id", "1 as quality"))
    assert forest.usual == quality_rules._expected_path(np.array([n]))[0]
    assert forest.split[:, 1].max() > 5  # first splits cover the range up to the last text


def test_quality_scores_rank_held_out_texts(rows):
    data = list(labelled_texts(600))
    described = quality_rules.with_statistics(rows([(i, t) for i, t, _ in data] + [(5000, None)],
                                                   "doc_id long, text string")).drop("text").checkpoint()
    labels = rows([(i, q) for i, _, q in data if i < 400], "doc_id long, quality int")
    scored = quality_classifier.score(described, quality_classifier.fit(described, labels)).collect()
    by_id = {r["doc_id"]: r["score"] for r in scored}
    assert all(0 <= s <= 1 for s in by_id.values()) and len(by_id) == 601
    assert sum((by_id[i] >= 0.5) == bool(q) for i, _, q in data if i >= 400) >= 195
    without = quality_classifier.fit(described, labels.where("false"))
    assert {r["score"] for r in quality_classifier.score(described, without).collect()} == {0.5}


def test_isotonic_levels_never_fall():
    starts, levels = quality_classifier.isotonic(np.array([1., 0, 3, 2, 5]), np.array([2., 2, 4, 4, 5]))
    assert (np.diff(levels) > 0).all() and starts[0] == 0
    assert levels.tolist() == [0.25, 0.625, 1.0]


def test_language_of_held_out_texts(rows):
    rng = random.Random(5)
    kinds = {"xx": ["lo", "mi", "na", "ra"], "yy": ["szt", "prz", "kow", "cha"]}

    def text(kind, n=40):
        return " ".join("".join(rng.choices(kinds[kind], k=2)) for _ in range(n))

    learned = rows([(i, text(k), k) for i in range(60) for k in kinds] + [(0, None, "xx"), (1, "lo", None)],
                   "doc_id long, text string, lang string")
    model = language_id.fit(learned)
    asked = rows([(0, text("xx"), 1), (1, text("yy"), 1), (2, None, 1), (3, "12 !?", 1), (4, "", 1)],
                 "doc_id long, text string, score int")
    found = {r["doc_id"]: r for r in language_id.identify(asked, model).collect()}
    assert [found[i]["lang_pred"] for i in range(5)] == ["xx", "yy", "und", "und", "und"]
    assert [found[i]["known"] for i in range(5)] == [True, True, False, False, False]
    nothing = language_id.fit(learned.where("false"))
    assert {r["lang_pred"] for r in language_id.identify(asked, nothing).collect()} == {"und"}


def test_license_notices_with_gaps_and_changes(rows):
    text = "Some words. Licensed under the Apache License, Version 2.0. The license of the other part: " \
           "This work is licensed, under the GNU General Public License version 3"
    found = license_scan.scan(rows([(1, text), (2, None), (3, ""), (4, "the license under review")],
                                   "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["license"]) for r in found] == [(1, "Apache-2.0"), (1, "GPL-3.0")]
    assert text[found[0]["start"]:found[0]["end"]] == "Licensed under the Apache License, Version 2.0"


def licenses(text):
    return [name for name, *_ in license_scan.Scanner(license_scan.WORDINGS).scan(text)]


def test_reserved_rights_are_a_notice():
    assert licenses("Some words. All rights reserved. More words.") == ["LicenseRef-All-Rights-Reserved"]
    assert licenses("No rights reserved.") == []


@pytest.mark.parametrize(("text", "expected"), [
    ("licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", ["CC-BY-NC-4.0"]),
    ("licensed under a Creative Commons Attribution-Non-Commercial-Share Alike 3.0 Unported License", ["CC-BY-NC-SA-3.0"]),
    ("This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License", ["CC-BY-ND-4.0"]),
    ("Licensed under CC BY 4.0", ["CC-BY-4.0"]),
    ("Licensed under CC BY-SA 4.0. Licensed under CC BY 3.0. See 3.0.", ["CC-BY-SA-4.0", "CC-BY-3.0"]),
    ("This work is licensed under the GNU General Public License, version 2", ["GPL-2.0"]),
    ("This work is licensed under the GNU General Public License, version 3.0 or any later version", ["GPL-3.0-or-later"]),
    ("This work is licensed under the GNU Lesser General Public License v2.1", ["LGPL-2.1"]),
    ("Licensed under the Apache License, Version 1.1", []),
    ("Licensed under the Apache License, Version 2", ["Apache-2.0"]),
    ("Released under the BSD License", []),
    ("you can redistribute it and/or modify it under the terms of the GNU General Public License, either version 3 of the "
     "License, or (at your option) any later version", ["GPL-3.0-or-later"]),
])
def test_notices_of_similar_licenses_are_told_apart(text, expected):
    assert licenses(f"Some words. {text}. More words.") == expected


def test_alignment_equals_the_longest_common_subsequence():
    rng = random.Random(0)
    for _ in range(150):
        a = [rng.randint(0, rng.choice([2, 50])) for _ in range(rng.randint(1, 30))]
        b = [x for x in a if rng.random() > 0.2] + [1]
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert near_dedup.aligned(np.array(a), np.array(b), 50) == table[-1, -1]


def test_near_duplicate_groups(rows):
    rng = random.Random(9)
    base, other = words(rng, 200), words(rng, 200)
    near = [base.replace(base.split()[k], "changed", 1) for k in (20, 90, 150)]
    shuffled = base.split()
    rng.shuffle(shuffled)
    texts = [base, other, base, *near, " ".join(shuffled), None, None, "", "", "two words", "two words"]
    df = rows([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, class_id int")
    found = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicate_groups(df).collect()}
    assert [found[i] for i in range(len(texts))] == [0, 1, 0, 0, 0, 0, 6, 7, 8, 9, 10, 11, 11]
    assert near_dedup.near_duplicate_groups(df.where("false")).count() == 0
    assert near_dedup.deduplicate(df).count() == 8


def test_texts_are_not_shuffled_to_drop_few_duplicates(rows):
    words = [f"word{i}" for i in range(60)]
    texts = [" ".join(words), " ".join([*words, "more"]), " ".join(reversed(words))]
    found = near_dedup.deduplicate(rows(list(enumerate(texts)), "doc_id long, text string"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert sorted(r["doc_id"] for r in found.collect()) == [0, 2]


def groups_by_all_comparisons(texts):
    """The smallest number that links lead to, from aligning every two texts."""
    expected, sequences = list(range(len(texts))), [near_dedup.shingles(t) for t in texts]
    for b in range(len(texts)):
        for a in range(b):
            if near_dedup.similarity(sequences[a], sequences[b]) >= near_dedup.SIMILARITY:
                low, high = sorted((expected[a], expected[b]))
                expected = [low if x == high else x for x in expected]
    return expected


def test_texts_that_repeat_one_line_are_grouped_as_by_all_comparisons(rows):
    rng = random.Random(2)
    line = words(rng, 7) + "\n"
    texts = [line * 60 + words(rng, 200 if i < 30 else 40) for i in range(42)]
    expected = groups_by_all_comparisons(texts)
    assert len(set(expected)) == 31
    found = near_dedup.near_duplicate_groups(rows(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == dict(enumerate(expected))


@pytest.mark.parametrize("block_rows", [1000, 30])
def test_a_large_group_that_mostly_does_not_link_to_its_first_text(rows, monkeypatch, block_rows):
    monkeypatch.setattr(links, "BLOCK_ROWS", block_rows)
    rng = random.Random(5)
    base = words(rng, 300).split()

    def changed(text, places):
        return [words(rng, 1) if i in places else word for i, word in enumerate(text)]

    texts = [" ".join(base)]
    for _ in range(25):  # families at the limit of likeness to the base and each other
        head = changed(base, set(rng.sample(range(0, 300, 6), rng.randint(5, 9))))
        texts += [" ".join(changed(head, {rng.randrange(300)})) for _ in range(5)]
    expected = groups_by_all_comparisons(texts)
    assert 5 < len(set(expected)) < 30 and expected.count(0) < 100
    found = near_dedup.near_duplicate_groups(rows(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == dict(enumerate(expected))


def test_short_texts_with_one_more_word_are_grouped(rows):
    rng = random.Random(8)
    short = [words(rng, 8) for _ in range(300)]
    texts = [*short, *[f"{t} more" if i % 2 else f"more {t}" for i, t in enumerate(short)]]
    found = near_dedup.near_duplicate_groups(rows(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: i % 300 for i in range(600)}


def test_distinct_documents_with_null_and_repeated_ids(rows):
    rng = random.Random(6)
    a, b, c, d, e = (words(rng, 60) for _ in range(5))
    data = [(None, a, None), (None, a, "x"), (None, b, "x"), (7, b, None), (3, b, "x"), (5, c, "x"), (5, c, None), (5, d, "x"),
            (None, e, "x"), (8, None, "x"), (8, None, "x"), (9, None, "x"), (None, "", "x"), (None, "", "x")]
    docs = rows(data, "doc_id long, text string, source string")
    found = corpus_pipeline.distinct_documents(docs.sparkSession, docs, "").select("doc_id", "text").collect()
    assert Counter(map(tuple, found)) == Counter(
        [(None, a), (3, b), (5, c), (5, d), (None, e), (8, None), (9, None), (None, "")])


def test_models_do_not_depend_on_the_order_of_rows(rows):
    data = [(i, t, q) for i, t, q in labelled_texts()]
    models = []
    for ordered in (data, data[::-1]):
        docs = rows([(i, t, f"kind {q}") for i, t, q in ordered], "doc_id long, text string, lang string").coalesce(1)
        labels = rows([(i, q) for i, _, q in ordered], "doc_id long, quality int")
        forest, limit = quality_rules.fit(quality_rules.with_statistics(docs), labels)
        models.append((language_id.fit(docs).centroids, forest.split, limit))
    for first, second in zip(*models, strict=True):
        assert np.array_equal(first, second, equal_nan=True)


SOURCE_FORMS = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                "that the following conditions are met: 1. Redistributions of source code must retain the notice. ")
THIRD_CLAUSE = ("3. Neither the name of the Example Project nor the names of its contributors may be used to endorse or promote "
                "products derived from this software without specific prior written permission. ")
FOR_ANY_PURPOSE = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                   "hereby granted")


@pytest.mark.parametrize(("text", "licenses"), [
    (SOURCE_FORMS, ["BSD-2-Clause"]), (SOURCE_FORMS + THIRD_CLAUSE, ["BSD-3-Clause"]),
    (SOURCE_FORMS + SOURCE_FORMS + THIRD_CLAUSE, ["BSD-2-Clause", "BSD-3-Clause"]),
    (FOR_ANY_PURPOSE + ". The software is provided as is.", ["0BSD"]),
    (FOR_ANY_PURPOSE + ", provided that the above copyright notice and this permission notice appear in all copies.", ["ISC"]),
    ("The contents of this file are subject to the Mozilla Public License Version 1.1 (the License)", ["MPL-1.1"]),
    ("This program is made available under the terms of the Eclipse Public License 2.0.", ["EPL-2.0"]),
    ("Jo has waived all copyright and related or neighboring rights under CC0 1.0 Universal.", ["CC0-1.0"]),
])
def test_licences_that_begin_alike_are_told_apart(text, licenses):
    assert [name for name, *_ in license_scan.Scanner(license_scan.WORDINGS).scan(text)] == licenses


@pytest.mark.parametrize("seed", range(4))
def test_alignment_is_no_longer_than_the_longest_common_subsequence(seed):
    rng = random.Random(seed)
    wording = words(rng, 25).split()
    text = [w if rng.random() < 0.9 else "other" for w in wording] + words(rng, 5).split()
    table = np.zeros((len(text) + 1, len(wording) + 1), int)
    for i, a in enumerate(text):
        for j, b in enumerate(wording):
            table[i + 1, j + 1] = table[i, j] + 1 if a == b else max(table[i, j + 1], table[i + 1, j])
    assert len(license_scan.align(text, wording)) == table[-1, -1]


def test_pipeline_stages_keep_columns_that_results_are_named_like(rows, tmp_path):
    rng = random.Random(9)
    labels = rows([(i, i % 2, 0) for i in range(60)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    texts = [words(rng, 60) for _ in range(60)]
    given = [(i, t, "en", 0.25, "s", False, "mine", 7) for i, t in enumerate(texts)]
    docs = rows(given, "doc_id long, text string, lang string, score double, statistics string, kept boolean, document string, "
                       "n_words int")
    for stage in (corpus_pipeline.known_language, corpus_pipeline.good_quality, corpus_pipeline.distinct_documents):
        left = stage(docs.sparkSession, docs, str(tmp_path))
        assert left.columns == docs.columns
        assert {tuple(r) for r in left.collect()} <= set(given)
    assert left.count() == 60
