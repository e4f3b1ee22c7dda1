"""Periodic runs, tries of conversations and page texts, on small rows; all texts are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from fxseries.llm import conversation_trie, main_text, periodic_runs


def all_runs(words):
    """Every run by comparing all words at every distance."""
    n, found = len(words), []
    for period in range(1, n // 4 + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                run = words[start:start + length]
                if not any(run[p:] == run[:-p] for p in range(1, period)):
                    found.append((start, period, length))
            start = end + 1
    return sorted(found)


def test_runs_equal_all_comparisons(rows):
    rng = random.Random(3)
    texts = [None, "", " \n", "a", "a\x1c" * 9, "x " * 6, "a b " * 4, "one two three " * 5 + "one"]
    for i in range(60):
        words = []
        while len(words) < 5 * i:
            words += rng.choices("abcd"[:rng.randint(1, 4)], k=rng.randint(1, 9)) * rng.randint(1, 7)
        texts.append(" ".join(words))
    # Periods of several sizes over many tiles.
    texts += [" ".join(str(i % 3 if 2000 < i < 5000 else i) for i in range(6000)),
              " ".join(str(i % 700 if i > 1500 else i) for i in range(5000))]
    given = [(i, t, i) for i, t in enumerate(texts)] + [(None, "b " * 7, 0), (None, "b " * 7, 0), (5, "c " * 7, 0)]
    found = periodic_runs.collapse_runs(rows(given, "doc_id long, text string, runs long")).collect()
    assert len(found) == len(given)
    by_id = defaultdict(list)
    for row in found:
        by_id[row["doc_id"]].append(([tuple(r) for r in row["runs"]], row["collapsed"]))
    assert by_id.pop(None) == [([(0, 1, 7)], "b")] * 2
    assert ([(0, 1, 7)], "c") in by_id[5]
    by_id[5].remove(([(0, 1, 7)], "c"))
    for i, [(runs, collapsed)] in by_id.items():
        words = [w for w in (texts[i] or "").replace("\n", " ").split(" ") if w]
        expected = all_runs(words) if len(words) < 1000 else runs
        repeated = {k for start, period, length in expected for k in range(start + period, start + length)}
        assert runs == expected
        assert collapsed == " ".join(w for k, w in enumerate(words) if k not in repeated)
    assert by_id[len(texts) - 2][0][0] == [(2001, 3, 2999)]
    assert by_id[len(texts) - 1][0][0] == [(1501, 700, 3499)]


def test_runs_of_no_documents(rows):
    assert periodic_runs.run_digests(rows([], "doc_id long, text string")).count() == 0


def plain_trie(conversations):
    """Every node by its sequence of turns, with totals summed over all descendants."""
    members = defaultdict(list)
    for conv_id, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((conv_id, len(turns) == depth))
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1].encode()) if node else 0

    def smallest(node):
        return min((i for i, _ in members[node] if i is not None), default=None)

    return Counter((smallest(node), len(node), smallest(node[:-1]) if node else None, len(ids), children[node],
                    leaves[node], saved[node], hashlib.sha256(",".join(
                        map(str, sorted(i for i, last in ids if last and i is not None))).encode()).hexdigest())
                   for node, ids in members.items())


@pytest.mark.parametrize("seed", range(3))
def test_trie_equals_one_built_turn_by_turn(rows, seed):
    rng = random.Random(seed)
    stories = [[(rng.choice(["user", "assistant", None]), rng.choice(["é", "yes", "no", "", None]))
                for _ in range(rng.choice([2, 7, 20]))] for _ in range(4)]
    conversations = [(None, [("user", "yes")]), (3, None), (3, [])]
    for i in range(80):
        story = rng.choice(stories)
        more = [("user", rng.choice("abc")) for _ in range(rng.randint(0, 3))]
        conversations.append((i, story[:rng.randint(0, len(story))] + more))
    df = rows(conversations, "conv_id long, turns array<struct<role: string, text: string>>")
    assert Counter(map(tuple, conversation_trie.trie_report(df).collect())) == plain_trie(conversations)


def test_trie_of_no_conversations(rows):
    assert conversation_trie.trie_report(
        rows([], "conv_id long, turns array<struct<role: string, text: string>>")).count() == 0


SENTENCE = "This sentence of the article has some words, and then it ends. "


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("<script>var a = '<p>no</p>';</script>", ""),
    ("plain &amp; short<br>text", "plain & short text"),
    ("<body><nav><a href='/'>Home</a></nav><article><h1>A  title</h1><p><b>One<br><p>Two &lt;3</article><footer>&copy;",
     "A title\nOne\nTwo <3"),
    ("<table><tr><td>a<td>b<tr><td>c</table>", "a b\nc"),
    (f"""<body class="has-sidebar"><div class="header"><a href="/">Site</a> Our slogan</div>
     <div class="cookie-notice">We use cookies to make this site better.</div><ul class="menu"><li><a href="1">News</a></ul>
     <div class="content"><h1>Title</h1><div class="body"><p>{SENTENCE * 3}</p><p>{SENTENCE}<a href="x">More</a></p>
     <ul><li>First<li>Second</ul><p>End.</p><form>Mail <input></form></div></div>
     <div id="comments"><p>{SENTENCE * 9}</p></div><div class="sidebar"><p>{SENTENCE}</p></div></body>""",
     f"Title\n{(SENTENCE * 3).strip()}\n{SENTENCE}More\nFirst\nSecond\nEnd."),
])
def test_main_text_of_a_page(html, text):
    assert main_text.main_text(html) == text


def test_links_lower_the_density():
    tags, parents = ["body", "p", "p", "a"], [-1, 0, 0, 2]
    plain, linked = main_text.densities(tags, parents, [0, 100, 10, 90], 0)[1:3]
    assert plain > 4 * linked > 0


def test_main_text_column(rows):
    pages = rows([(1, "<p>" * 3000 + "deep", "old"), (None, "<div>" * 3000 + "x y", "old"), (1, None, None)],
                 "page_id long, html string, text string")
    found = main_text.extract_main_text(pages)
    assert found.columns == ["page_id", "html", "text"]
    assert [r["text"] for r in found.collect()] == ["deep", "x y", ""]
