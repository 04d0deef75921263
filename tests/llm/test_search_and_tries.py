"""Conversation tries, ranked search and page texts against plain Python versions."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tripstar.llm import lexical_search, prefix_trie
from tripstar.llm.html_text import main_texts
from tripstar.llm.lexical_search import build_index, search
from tripstar.llm.prefix_trie import ends_digests

TURNS = "conv_id long, turn long, role string, text string, node string"


def made_up_turns():
    """Short random turns, so that conversations often open alike; ids far apart, odd values, repeats."""
    rng = random.Random(3)
    rows = [(c * 1000 - 5, t, rng.choice(["user", "assistant"]), rng.choice(["a", "bb", "ccc"])) for c in range(60) for t in range(rng.randrange(1, 7))]
    rows += [(7, None, None, None), (7, 0, "user", "a"), (7, 0, "user", "a"), (8, 0, "user", "é" * 5000), (None, 0, "user", "lost")]
    rows += [(10**12, t, "user", "deep") for t in range(1500)]
    return rows


def trie_by_hand(rows, more=()):
    conversations = defaultdict(list, {c: [] for c in more})
    for conv_id, turn, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        conversations[conv_id].append((role or "", text or ""))
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaves, saved, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shard", [2, 1024])
def test_trie_matches_grouping_by_first_turns(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_trie, "SHARD_CONVERSATIONS", shard)
    rows = [r for r in made_up_turns() if r[0] != 10**12 or r[1] < 40]
    more = spark.createDataFrame([(7,), (123,), (None,)], "conv_id long")
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame([(*r, "x") for r in rows], TURNS), more)
    found = nodes.join(ends_digests(ends), "node", "left").collect()
    columns = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    nothing = hashlib.sha256(b"").hexdigest()
    assert len(found) == len({r["node"] for r in found})
    assert {(*(r[c] for c in columns), r["sha256"] or nothing) for r in found} == trie_by_hand(rows, more=(7, 123))


def test_trie_of_long_conversations_and_of_none(spark):
    turns = spark.createDataFrame([(*r, "x") for r in made_up_turns()], TURNS)
    assert prefix_trie.prefix_trie(turns).nodes.agg({"depth": "max"}).first()[0] == 1500
    nodes, ends = prefix_trie.prefix_trie(turns.limit(0))
    assert nodes.count() == 0 and ends_digests(ends).count() == 0


def ranked_by_hand(docs, items, k):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    total, held = sum(sum(c.values()) for _, c in counts), Counter(t for _, c in counts for t in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            slack = 10 + 90 * sum(c.values()) * len(counts) // total
            worth = lambda t: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[t] + 1)))
            scores.append((-sum(worth(t) * (10**9 * c[t] // (1000 * c[t] + 8 * slack)) for t in set(terms(text)) if t in c), doc_id is None, doc_id))
        out += [(item_id, place + 1, doc_id, -score) for place, (score, _, doc_id) in enumerate(sorted(s for s in scores if s[0] < 0)[:k])]
    return sorted(out, key=lambda r: (r[0], r[1]))


@pytest.mark.parametrize("shard_bytes,ranges,items_at_once", [(2**24, 512, 2000), (3000, 2, 3)])
def test_search_matches_scoring_every_document(spark, monkeypatch, shard_bytes, ranges, items_at_once):
    monkeypatch.setattr(lexical_search, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(lexical_search, "RANGES_AT_ONCE", ranges)
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", items_at_once)
    rng = random.Random(8)
    word = lambda: rng.choice(["The", "été", "x-1", "R2", "猫"]) + str(int(rng.paretovariate(0.5)) % 900)
    docs = [(i, " ".join(word() for _ in range(rng.randrange(1, 80)))) for i in range(300)]
    docs += [(i, docs[5][1]) for i in range(400, 440)] + [(500, None), (501, ""), (502, "?!"), (503, " ".join(word() for _ in range(20_000))), (None, docs[6][1]), (3, "the1 the1")]
    items = [(i, docs[i * 7][1]) for i in range(6)] + [(6, docs[5][1].upper()), (7, None), (8, "unheardof"), (9, "the1"), (1, "the1 r21")]
    index = build_index(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score long"))
    key = lambda r: (r[0], r[1], r[3])
    found = [tuple(r) for r in search(index, spark.createDataFrame(items, "item_id long, text string"), k=10).collect()]
    assert sorted(found, key=key) == sorted(ranked_by_hand(docs, items, 10), key=key)


def test_search_without_documents_or_items(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(build_index(none), items).count() == 0
    assert search(build_index(items.toDF("doc_id", "text")), items.limit(0)).count() == 0


def page(body):
    return f"<!doctype html><html><head><title>Site</title><style>p{{}}</style></head><body class='no-sidebar'>{body}</body></html>"


STORY = "This made-up report tells at some length what happened in the harbour on that windy evening."


def made_up_pages():
    """Pages of four layouts, each with the text expected from it."""
    menu = "<ul class='menu'>" + "".join(f"<li><a href='/{i}'>Section {i}</a></li>" for i in range(8)) + "</ul>"
    blog = lambda i, text: (
        f"http://blog.example/{i}",
        page(f"<header>Blog</header>{menu}<div class='wrap has-sidebar'><div class='post post-{i}'><h2>Title {i}</h2>{text}<div class='share-buttons'>Share this</div>"
             f"<div id='comments'><p>{'A reader disagrees with every word of this. ' * 9}</p></div></div><div class='sidebar'><p>{STORY}</p></div></div><div class='cookie-notice'><p>We use cookies.</p></div>"),
    )
    out = [(*blog(i, f"<p>{STORY} <b>No</b>{i}.</p><p>R&amp;D&nbsp;and <i>m</i>ore<br>lines\n there"), f"Title {i} {STORY} No{i}. R&D and more lines there") for i in range(5)]
    # Alone this page would give its sidebar's neighbour no chance: the host's path finds its one word.
    out.append((*blog(9, "<p>Gone."), "Title 9 Gone."))
    out.append(("https://NEWS.example:80/a", page(f"<nav>{menu}</nav><main><article><header><h1>Head</h1><p>By a reporter</p></header><p>{STORY}<script>var p='</p>'</script><section><p>More.</section><form><p>Sign up now</p></form></article></main><aside><p>{STORY}</aside>"), f"Head {STORY} More."))
    out.append((None, f"<p>{STORY}<p>{STORY}<div hidden>secret</div><p class='x", f"{STORY} {STORY}"))
    out += [("not a url", "", ""), ("http://none.example", None, ""), ("http://menu.example", page(f"<nav>{menu}</nav>"), ""), ("http://plain.example", f"{STORY} 1 < 2", f"{STORY} 1 < 2")]
    return out


def test_main_texts_leave_out_what_surrounds_the_article(spark):
    pages = spark.createDataFrame([(i, url, source, "x", "y") for i, (url, source, _) in enumerate(made_up_pages())], "page_id long, url string, html string, host string, path string")
    found = {r["page_id"]: r for r in main_texts(pages).collect()}
    assert {i: r["text"] for i, r in found.items()} == {i: text for i, (_, _, text) in enumerate(made_up_pages())}
    assert all((r["host"], r["path"]) == ("x", "y") for r in found.values())
    assert main_texts(pages.limit(0)).count() == 0
    assert main_texts(pages.unionByName(pages)).count() == 2 * len(found)
