"""Operators on vectors, chats and web pages, against plain versions of what they compute."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from authwatch.llm import chat_snapshots, hard_negatives, hyperplane_tree, prefix_trie, vector_links, web_archive

CONVERSATIONS = "conv_id long, turn int, role string, text string"


def test_vector_links_match_all_pairs(spark):
    pick = np.random.default_rng(5)
    base = pick.normal(size=(60, 24))
    near = [base[i % 20] + pick.normal(size=24) * 0.05 * (i % 5) for i in range(150)]
    vectors = [*base.tolist(), *(v.tolist() for v in near), (base[0] * 1e200).tolist(), base[1].tolist()]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [float("inf"), *[1.0] * 23], [None, *[1.0] * 23], []]
    rows = [(i, v, "own") for i, v in enumerate([*vectors, *odd])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links string")
    unit = np.array([np.array(v) / np.abs(v).max() for v in vectors])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    for table in (df.unionByName(df),):
        got = {r.vec_id: r for r in vector_links.link_vectors(table).collect()}
        assert len(got) == len(rows)
        reach = np.linalg.matrix_power(linked.astype(float), 64) > 0
        for i in range(len(vectors)):
            assert (got[i].n_links, got[i].component_id) == (linked[i].sum() - 1, int(np.flatnonzero(reach[i])[0]))
        assert all(got[i].n_links == 0 and got[i].kept for i in range(len(vectors), len(rows)))
    assert vector_links.link_vectors(df.limit(0)).count() == 0


def test_large_components_are_compared_in_cells(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "CELL_ROWS", 7)
    pick = np.random.default_rng(6)
    centre = pick.normal(size=16)
    rows = [(i, (centre + pick.normal(size=16) * 0.01).tolist()) for i in range(60)]
    got = vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert all(r.n_links == 59 and r.component_id == 0 for r in got)


def test_transform_keeps_lengths_and_undoes_itself():
    rows = np.random.default_rng(7).normal(size=(5, 32))
    turned = vector_links.hadamard(rows)
    assert np.allclose(np.linalg.norm(turned, axis=1), np.linalg.norm(rows, axis=1))
    assert np.allclose(vector_links.hadamard(turned), rows)


def test_only_the_longest_snapshots_are_rendered(spark):
    # Turns made up for the test; conversation 1 and 2 are snapshots of 3, and 5 copies 4.
    talk = [("user", "hi"), ("assistant", "hello"), ("user", None), (None, "")]
    logs = {1: talk[:1], 2: talk[:3], 3: talk, 4: talk[1:], 5: talk[1:], 6: [("user", "hi "), *talk[1:]]}
    rows = [(c, t, role, text, "own") for c, turns in logs.items() for t, (role, text) in enumerate(turns)]
    rows += [rows[0], (None, 0, "user", "hi", "own")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place string")
    got = {r.conv_id: r for r in chat_snapshots.render_conversations(df).collect()}
    assert {k: (r.n_turns, r.n_copies) for k, r in got.items()} == {3: (4, 1), 4: (3, 2), 6: (4, 1)}
    assert got[3].chat == "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n<|user|>\n<|end|>\n<||>\n<|end|>\n"
    assert chat_snapshots.render_conversations(df.limit(0)).count() == 0


def ordered_turns(rows, repeats=True):
    """Role and text of each conversation's turns, in order; made-up ``rows`` as in the table of conversations."""
    found = defaultdict(list)
    for conv, *turn in rows if repeats else set(rows):
        if conv is not None:
            found[conv].append(turn)
    return {c: [tuple(t[1:]) for t in sorted(turns, key=lambda t: [(x is not None, x) for x in t])] for c, turns in found.items()}


def random_conversations(seed: int) -> list[tuple]:
    """Conversations that often begin alike, with turn numbers that are missing, repeated, or past a thousand."""
    pick = random.Random(seed)
    rows = []
    for conv in range(60):
        first = pick.choice([0, 1022, -3])
        for turn in range(pick.choice([1, 2, 3, 5, 40 if conv == 7 else 4])):
            number = None if pick.random() < 0.05 else first + turn
            rows.append((conv, number, pick.choice(["user", "user", None]), pick.choice(["hi", "hi", "", None, "näh"])))
    return [*rows, *rows[::9], (None, 1, "user", "hi")]


@pytest.mark.parametrize("seed", [1, 2])
def test_maximal_conversations_match_a_plain_version(spark, seed):
    rows = random_conversations(seed)
    turns = ordered_turns(rows, repeats=False)
    expected = {}
    for conv in sorted(turns):
        copies = [c for c in turns if turns[c] == turns[conv]]
        continued = any(len(t) > len(turns[conv]) and t[: len(turns[conv])] == turns[conv] for t in turns.values())
        if conv == min(copies) and not continued:
            expected[conv] = (len(turns[conv]), len(copies), "".join(f"<|{r or ''}|>\n{t or ''}<|end|>\n" for r, t in turns[conv]))
    got = chat_snapshots.render_conversations(spark.createDataFrame(rows, CONVERSATIONS)).collect()
    assert {r.conv_id: (r.n_turns, r.n_copies, r.chat) for r in got} == expected
    assert len(got) == len(expected)


def plain_trie(turns: dict[int, list[tuple]], ids: list[int]) -> set[tuple]:
    """Every node as the report gives it, from the beginnings of all conversations."""
    members = defaultdict(list)
    for conv in ids:
        for depth in range(len(turns.get(conv, [])) + 1):
            members[tuple(turns.get(conv, [])[:depth])].append(conv)
    nodes = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        childless = [n for n in below if not any(len(m) > len(n) and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(turns.get(c, [])) == len(node))
        nodes.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in below), len(childless), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return nodes


@pytest.mark.parametrize(("seed", "component"), [(3, 10), (4, 1 << 14)])
def test_trie_matches_a_plain_version(spark, monkeypatch, seed, component):
    monkeypatch.setattr(prefix_trie, "COMPONENT_TURNS", component)
    monkeypatch.setattr(prefix_trie, "IDS_PER_PIECE", 4)
    rows = random_conversations(seed)
    turns = {c: [(r or "", t or "") for r, t in found] for c, found in ordered_turns([(c, n, r or "", t or "") for c, n, r, t in rows]).items()}
    ids = [*range(60), 100, 101]
    got = prefix_trie.trie_report(spark.createDataFrame(rows, CONVERSATIONS), spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()
    assert {tuple(r) for r in got} == plain_trie(turns, ids)
    assert len({(r.conv_id, r.depth) for r in got}) == len(got)


def test_trie_without_conversations_or_turns(spark):
    none = spark.createDataFrame([], CONVERSATIONS)
    assert prefix_trie.trie_report(none, none.select("conv_id")).count() == 0
    got = prefix_trie.trie_report(none, spark.createDataFrame([(5,), (3,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in got] == [(3, 0, None, 2, 0, 1, 0)]


def plain_negatives(rows: list[tuple]) -> set[tuple]:
    """Hard negatives of the ids divisible by 5, from all pairs."""
    usable = {i: (label, np.floor(np.array(v, float) * 256)) for i, v, label, _ in rows if i is not None and label is not None and v and None not in v and np.isfinite(v).all()}
    found = set()
    for anchor in (i for i in usable if i % 5 == 0):
        label, vector = usable[anchor]
        ranked = sorted((-int(vector @ v), i) for i, (_, v) in usable.items() if i != anchor)
        for best, positive in [r for r in ranked if usable[r[1]][0] == label][:5]:
            fit = [r for r in ranked if usable[r[1]][0] != label and 50 * -best <= 100 * -r[0] <= 95 * -best]
            found |= {(anchor, positive, k + 1, i, -best, -score) for k, (score, i) in enumerate(fit[:3])}
    return found


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hyperplane_tree, "CELL_ROWS", 30)
    monkeypatch.setattr(hyperplane_tree, "LEAST_SPLIT", 10)
    pick = np.random.default_rng(8)
    centres = pick.normal(size=(6, 8)) * 3
    vectors = [(centres[i % 6] + pick.normal(size=8)).tolist() for i in range(250)] + [centres[0].tolist()] * 90
    odd = [None, [float("nan")] * 8, [None, *[1.0] * 7], [float("inf")] * 8]
    rows = [(i, v, int(pick.integers(3)), "own") for i, v in enumerate([*vectors, *odd])]
    rows += [(1000, vectors[0], None, "own"), (None, vectors[0], 1, "own")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, query string")
    expected = plain_negatives(rows)
    for table in (df, df.unionByName(df)):
        got = hard_negatives.mine_negatives(table, anchors=F.col("vec_id") % 5 == 0).collect()
        assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert hard_negatives.mine_negatives(df.limit(0), anchors=F.col("vec_id") % 5 == 0).count() == 0


def test_tree_skips_leaves_out_of_reach(monkeypatch):
    monkeypatch.setattr(hyperplane_tree, "CELL_ROWS", 50)
    monkeypatch.setattr(hyperplane_tree, "LEAST_SPLIT", 10)
    pick = np.random.default_rng(9)
    rows = np.repeat(pick.normal(size=(8, 5)) * 50, 60, axis=0) + pick.normal(size=(480, 5))
    tree = hyperplane_tree.fit_tree(rows, len(rows))
    leaf, ranges = hyperplane_tree.place_rows(tree, rows)
    for node in hyperplane_tree.nodes_of(tree):
        node.low, node.high = (np.full((len(node.points), len(node.children)), sign * np.inf) for sign in (1, -1))
    for number, child, point, low, high in ranges:
        node = hyperplane_tree.nodes_of(tree)[number]
        node.low[point, child], node.high[point, child] = low, high
    queries, inner, outer = rows[::60], np.full(8, 2.0), np.full(8, 6.0)
    away = np.linalg.norm(queries[:, None] - rows[None], axis=2)
    needed = {(q, leaf[r]) for q, r in zip(*np.nonzero((away >= 2) & (away <= 6)))}
    reached = {(q, number) for number, which in hyperplane_tree.leaves_in_reach(tree, queries, inner, outer) for q in which}
    assert needed <= reached and len(reached) < 8 * len(set(leaf)) / 2


def pages(spark):
    # The third page holds text that looks like the start of a record.
    html = ["<p>é</p>", "<p>é</p>", "a\r\n\r\nWARC/1.1\r\n\r\nb", None, "", "z" * 100_000, "<p>é</p>"]
    rows = [(i, [None, "http://a.example/x y\r\nz", "b.example"][i % 3], h, "own") for i, h in enumerate(html)]
    return html, spark.createDataFrame(rows, "page_id long, url string, html string, digest string")


def test_archives_round_trip(spark):
    html, df = pages(spark)
    first: dict[bytes, int] = {}
    expected = {}
    for i, text in enumerate(html):
        body = (text or "").encode()
        stored = first.setdefault(body, i)
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        expected[i] = (len(body), digest, "response", None) if stored == i else (len(body), digest, "revisit", stored)
    for table in (df, df.unionByName(df)):
        rows = web_archive.archive_round_trip(table).collect()
        assert len(rows) == len(html)
        assert {r.page_id: tuple(r)[1:] for r in rows} == expected
    assert web_archive.archive_round_trip(df.limit(0)).count() == 0


def test_captures_carry_payload_and_partners(spark, tmp_path):
    html, df = pages(spark)
    web_archive.write_archives(df, str(tmp_path / "archives"), min_bytes=9)
    captures = web_archive.assemble_captures(web_archive.read_archives(spark, str(tmp_path / "archives"))).collect()
    stored = {int(r.metadata.fields["page-id"]): bytes(r.response.payload or b"") for r in captures}
    assert all(stored[i] == (html[i] or "").encode() for i in (0, 2, 3, 4, 5))
    assert sum(r.response.record_type == "revisit" for r in captures) == 2
    assert all(r.request.concurrent_to == r.response.record_id for r in captures)


def test_archives_of_single_members_are_read():
    record = web_archive.format_record({"WARC-Type": "response", "Content-Type": "application/http"}, "HTTP/1.1 200 OK\r\n\r\nbody")
    data = (record + "\r\n\r\n").encode()
    for content in (data * 3, gzip.compress(data) * 3):
        assert [r["payload"] for r in web_archive.parse_archive(content)] == [b"body"] * 3
