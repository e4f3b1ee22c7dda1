"""Operators on URLs, vectors and whole tables, checked on small rows made for the tests."""

import math

import numpy as np

from fxseries.llm import embedding_dedup, links, sharding, url_filter


def test_rules_and_parts_of_urls(rows):
    urls = ["http://A.Example.ORG/es/x?q", "https://example.org/en/17", "https://notexample.org/en/17#a",
            "https://fr.shop.com/fr/", "http://shop.com/de/1", "http://org", None, "no url", "x://y.com?/de/"]
    found = {r["page_id"]: r for r in url_filter.judge(
        rows([(i, u, 1) for i, u in enumerate(urls)], "page_id long, url string, host int"),
        url_filter.labelled_urls(rows([], "a int").sparkSession)).collect()}
    assert [found[i]["rule"] for i in range(9)] == [
        "example.org/es/", "example.org/en/1", "org/", "com/fr/", "com/de/", None, None, None, None]
    assert [found[i]["verdict"] for i in range(5)] == ["block", "block", "allow", "allow", "block"]
    assert [(found[i]["host"], found[i]["path"]) for i in (0, 5, 6, 7, 8)] == [
        ("a.example.org", "/es/x"), ("org", ""), ("", ""), ("", ""), ("y.com", "")]


def test_model_blocks_unseen_sites_of_blocked_kinds(rows):
    urls = [(0, "https://mega-casino-bets.example/en/8"), (1, "https://village-choir.example/en/8")]
    labelled = url_filter.labelled_urls(rows([], "a int").sparkSession)
    found = url_filter.judge(rows(urls, "page_id long, url string"), labelled, rules=[]).orderBy("page_id").collect()
    assert [r["verdict"] for r in found] == ["block", "allow"]


def test_components_of_a_chain_a_star_and_a_loop(rows):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7000, 7001), (7001, 7000)]
    found = links.connected_components(rows([*edges, (5, 5)], "a long, b long")).collect()
    assert {r["id"]: r["component"] for r in found} == (
        {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 160)} | {7000: 7000, 7001: 7000})


def test_embedding_links_equal_all_comparisons(rows, monkeypatch):
    monkeypatch.setattr(links, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 16))
    vectors = [(centres[i % 30] + 0.12 * rng.normal(size=16)).astype(np.float32).tolist() for i in range(300)]
    vectors[7] = vectors[37]
    labels = [i % 30 % 3 for i in range(300)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [math.nan] * 16, 1), (903, [None] * 16, 1), (904, vectors[0], None),
           (905, [math.inf] + [1.0] * 15, 1), (906, [], 1)]
    df = rows([*zip(range(300), vectors, labels, strict=True), *odd], "vec_id long, embedding array<float>, label int")
    found = {r["vec_id"]: r for r in embedding_dedup.linked_groups(df).collect()}
    unit = np.array(vectors, float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & np.equal.outer(labels, labels)
    assert sum(found[i]["n_links"] for i in range(300)) >= 0.95 * (linked.sum() - 300)
    assert all(found[i]["n_links"] <= linked[i].sum() - 1 for i in range(300))
    assert found[7]["component_id"] == found[37]["component_id"]
    assert all((found[i]["n_links"], found[i]["component_id"]) == (0, i) for i, *_ in odd)


def test_shards_are_even_and_slots_gapless(rows):
    df = rows([(i % 50, None if i % 3 else "x") for i in range(501)], "doc_id long, slot string").repartition(7)
    found = sharding.shuffle_into_shards(df.withColumnRenamed("slot", "text"), 4).toPandas()
    assert sorted(found.groupby("shard").size()) == [125, 125, 125, 126]
    assert all(sorted(part) == list(range(len(part))) for _, part in found.groupby("shard")["slot"])
    assert found["doc_id"].value_counts().to_dict() == {i: 11 if i == 0 else 10 for i in range(50)}
    assert sharding.shuffle_into_shards(df.where("false").drop("slot"), 4).count() == 0


def test_hypergeometric_draws_have_the_right_mean_and_spread():
    rng = np.random.default_rng(0)
    drawn = [sharding.hypergeometric(rng, 300, 700, 100) for _ in range(4000)]
    assert abs(np.mean(drawn) - 30) < 0.4
    assert abs(np.var(drawn) - 100 * 0.3 * 0.7 * 900 / 999) < 1.5
    assert abs(sharding.hypergeometric(rng, 10**12, 10**12, 10**10) - 5 * 10**9) < 10**6


def test_shards_and_links_of_odd_tables(rows):
    table = rows([(i % 3 if i else None, "old", -1) for i in range(50)], "id long, shard string, slot int")
    dealt = sharding.shuffle_into_shards(table, shards=4)
    assert dealt.columns == ["id", "shard", "slot"]
    assert sorted((r["shard"], r["slot"]) for r in dealt.collect()) == [
        (s, k) for s, n in enumerate((13, 13, 12, 12)) for k in range(n)]
    vectors = [(1, "a", [1.0, 0.0]), (1, "a", [0.0, 1.0]), (2, "a", [0.0, 1.0]), (None, "a", [1.0, 0.0]), (4, None, [1.0, 0.0])]
    found = embedding_dedup.linked_groups(rows(vectors, "vec_id long, label string, embedding array<double>")).collect()
    assert sorted(map(tuple, found), key=str) == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (4, 0, 4), (None, 0, None)]


def test_traversal_visits_cells_as_a_full_sort_does():
    rng = np.random.default_rng(8)
    vectors = embedding_dedup.unit(list(rng.normal(size=(300, 10))), 10)
    index = embedding_dedup.MultiIndex(vectors, 8)
    first, second = (((part[:, None, :] - book[None]) ** 2).sum(2) for part, book in
                     zip((vectors[:, :5], vectors[:, 5:]), index.books, strict=True))
    sums = (first[:, :, None] + second[:, None, :]).reshape(300, 64)
    assert (index.cells(vectors, 20) == sums.argsort(1)[:, :20]).all()
    assert (np.sort(index.cells(vectors, 100)) == np.arange(64)).all()


def test_comparisons_for_each_vector_grow_far_less_than_the_table():
    vectors = embedding_dedup.unit(list(np.random.default_rng(5).normal(size=(100_000, 16))), 16)

    def comparisons(rows):
        index = embedding_dedup.fitted_index(vectors[:4000], np.zeros(4000, int), rows)
        cells = index.cells(vectors[:rows], index.visits)
        return (np.bincount(cells.ravel()).astype(float) ** 2).sum() / rows

    assert comparisons(100_000) < 2 * comparisons(10_000)


def test_repeated_and_single_vectors_can_be_indexed():
    for vectors in (np.ones((1, 1)), np.ones((1, 6)) / 6 ** 0.5, np.eye(3)):
        index = embedding_dedup.fitted_index(vectors, np.zeros(len(vectors), int), len(vectors))
        assert index.cells(vectors, index.visits).shape == (len(vectors), index.visits)
