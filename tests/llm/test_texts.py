"""Operators on documents, against plain versions of what they compute."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from authwatch.llm import byte_pairs, language_id, line_spread, packing, passage_repeats, quality_rules, shingle_join, token_counts
from tests.llm.samples import documents, texts, with_repeats, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    own = WORD.findall(text)
    windows = Counter(zip(own, own[1:], own[2:]))
    covered = {i + k for i in range(len(own) - 2) for k in range(3) if windows[tuple(own[i : i + 3])] > 1}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(own), sum(map(len, own)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_text_counts(spark):
    rows = [*texts(), "a a a a", "a b c a b c x", "same line\nsame line\n\n\nsame line", "$# <a> |b| & c*"]
    df = documents(spark, rows)
    counts = df.select("doc_id", quality_rules.text_counts(df.text).alias("c")).select("doc_id", "c.*").collect()
    assert {r.doc_id: tuple(r)[1:6] for r in counts} == {i: plain_counts(t) for i, t in enumerate(rows)}


def test_rules_learn_to_reject_marked_documents(spark):
    rows = [" ".join(w + "***" * (i % 4 == 0) for w in words(i, 60)) for i in range(400)]
    df = documents(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(200)], "doc_id long, quality int")
    judged = quality_rules.judge_documents(df, labels).collect()
    assert all(r.kept == (r.doc_id % 4 != 0) for r in judged)
    assert quality_rules.keep_good_documents(df, labels).count() == 300


def test_rules_without_labels_or_documents(spark):
    df = documents(spark)
    none = spark.createDataFrame([], "doc_id long, quality int")
    judged = quality_rules.judge_documents(with_repeats(df), none).collect()
    assert len(judged) == 2 * df.count() + 1
    assert all(r.kept == (not r.base_failed) for r in judged)
    assert quality_rules.judge_documents(df.limit(0), none).count() == 0


def test_byte_pairs_match_the_library(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    rows = [*texts(), "aaaa aaaaa aaa", "  a  b\n\n c ", "\n\n\nfoo\n bar \n"]
    vocabulary = byte_pairs.Vocabulary.from_file(path)
    library = Tokenizer.from_file(path)
    df = documents(spark, rows)
    coded = byte_pairs.encode(df, vocabulary)
    for r in byte_pairs.decode(coded, vocabulary).collect():
        assert r.token_ids == library.encode(rows[r.doc_id] or "", add_special_tokens=False).ids
        assert r.decoded == (rows[r.doc_id] or "")
        assert r.n_words == "own"
    assert byte_pairs.round_trip_digests(with_repeats(df), vocabulary).count() == 2 * len(rows) + 1
    assert byte_pairs.encode(df.limit(0), vocabulary).count() == 0


def test_packing_keeps_every_token_once(spark):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = [*texts(), *(" ".join(words(s, 300)) + ". " + " ".join(words(s + 1, 300)) for s in range(20, 60))]
    found = defaultdict(list)
    sequences = defaultdict(list)
    for r in packing.pack(documents(spark, rows), path, length=512).collect():
        found[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(rows):
        pieces = sorted(found[i], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces[:-1])]).tolist()
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    padding = 0
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == np.cumsum([0, *(r.length for r in pieces[:-1])]).tolist()
        total = sum(r.length for r in pieces)
        assert total <= 512
        padding += 0 if total & (total - 1) == 0 else 512 - total
    assert padding < 0.05 * 512 * len(sequences)


def test_packing_reports_checksums(spark):
    path = tokenizer_file("word_bpe_49k.json")
    df = with_repeats(documents(spark))
    sums = sorted(r.ids_crc32 for r in packing.packed_digests(df, path).collect())
    assert sums == sorted(zlib.crc32(r.ids) for r in packing.pack(df, path).collect())
    assert packing.pack(df.limit(0), path).count() == 0


def test_cuts_are_the_cheapest():
    pick = np.random.default_rng(3)
    for _ in range(50):
        places = np.concatenate([[0], np.cumsum(pick.integers(1, 9, 12))])
        prices = pick.integers(0, 6, 13).astype(float)
        best = {0: 0.0}
        for j in range(1, 13):
            best[j] = min(best[i] + 16 - (places[j] - places[i]) + prices[j] for i in range(j) if places[j] - places[i] <= 16)
        cuts = packing.choose_cuts(places, prices, 16)
        price = dict(zip(places.tolist(), prices))
        assert sum(16 - (b - a) + price[b] for a, b in zip(cuts, cuts[1:])) == pytest.approx(best[12])


def test_token_counts_match_word_by_word_scoring(spark):
    model = token_counts.Unigrams({b: s for b, s in [(b" ab", -1.0), (b"ab", -1.5), (b"abc", -1.2), (b"ca", -1.0)]}, 3)
    model.scores |= {bytes([b]): -4.0 for b in range(256)}

    def plain(word: bytes) -> int:
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            options = [(best[a][0] + model.scores[word[a:end]], best[a][1] + 1) for a in range(max(0, end - 3), end) if word[a:end] in model.scores]
            best.append(max(options, key=lambda o: o[0]))
        return best[-1][1]

    rows = [*texts(), "ab abc abca ab abcab cab", "  ab\n\n\tabc  ab \n", "ab's  ab12 ab"]
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.count_tokens(documents(spark, rows), model).collect()}
    for i, text in enumerate(rows):
        own = regex.findall(byte_pairs.PRE_TOKEN, text or "")
        assert "".join(own) == (text or "")
        assert got[i] == (len((text or "").encode().split()), sum(plain(w.encode()) for w in own))
    assert token_counts.count_tokens(with_repeats(documents(spark)), model).count() == 2 * len(texts()) + 1


def test_white_space_counts_as_tokens(spark):
    model = token_counts.Unigrams({bytes([b]): -4.0 for b in range(256)} | {b"    ": -1.0, b"\n\n": -1.0, b" a": -1.0}, 4)
    rows = {"a a": 2, "a\na": 3, "a\n\na": 4, "a\t\ta": 4, "a     a": 3, "\n\n": 1}
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(documents(spark, list(rows)), model).collect()}
    assert got == dict(enumerate(rows.values()))


def test_near_duplicates_match_all_pairs(spark):
    rows = texts()
    for family in range(12):
        base = words(100 + family, 150)
        for copy in range(6):
            edited = list(base)
            for k in range(copy):
                edited[17 * k + family] = f"edit{copy}"
            rows.append(" ".join(edited))
    sets = []
    for text in rows:
        own = (text or "").encode().split()
        sets.append({tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    links = defaultdict(set)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if i != j and a and b and len(a & b) >= 0.8 * len(a | b):
                links[i].add(j)
    for df in (with_repeats(documents(spark, rows)),):
        got = {r.doc_id: r for r in shingle_join.near_duplicate_classes(df).collect()}
        assert {i: got[i].n_links for i in range(len(rows))} == {i: len(links[i]) for i in range(len(rows))}
        for i in range(len(rows)):
            reached, todo = {i}, [i]
            while todo:
                new = links[todo.pop()] - reached
                reached |= new
                todo += new
            assert got[i].class_id == min(reached)
    assert shingle_join.near_duplicate_classes(documents(spark).limit(0)).count() == 0


def test_large_buckets_split_without_losing_links(spark, monkeypatch):
    # Many texts share a passage; the small limits force splits and several cells for each group.
    monkeypatch.setattr(shingle_join, "SMALL_BUCKET", 8)
    monkeypatch.setattr(shingle_join, "CELL_ROWS", 5)
    shared = words(300, 100)
    rows = [" ".join(shared + words(400 + i // 2, 60)) for i in range(60)]
    got = {r.doc_id: r for r in shingle_join.near_duplicate_classes(documents(spark, rows)).collect()}
    assert all(r.n_links == 1 and r.class_id == i - i % 2 for i, r in got.items())


def plain_repeats(rows: list[str | None], window: int) -> dict[int, list[bytes]]:
    split = [(t or "").encode().split() for t in rows]
    first: dict[tuple, int] = {}
    for i, own in enumerate(split):
        for k in range(len(own) - window + 1):
            first.setdefault(tuple(own[k : k + window]), i)
    kept = {}
    for i, own in enumerate(split):
        gone = {k + n for k in range(len(own) - window + 1) if first[tuple(own[k : k + window])] < i for n in range(window)}
        kept[i] = [w for k, w in enumerate(own) if k not in gone]
    return kept


@pytest.mark.parametrize("group_rows", [20_000, 1])
def test_repeated_passages_are_cut(spark, monkeypatch, group_rows):
    monkeypatch.setattr(passage_repeats, "GROUP_ROWS", group_rows)
    passage = words(2, 70)
    rows = [*texts(), *(" ".join(words(500 + i, 20) + passage[i:] + words(600 + i, 20)) for i in range(12))]
    expected = plain_repeats(rows, 50)
    for df in (with_repeats(documents(spark, rows)),):
        for r in passage_repeats.cut_repeats(df).where("doc_id is not null").collect():
            assert (r.text or "").encode().split() == expected[r.doc_id]
            assert (r.n_words, r.n_removed) == (len((rows[r.doc_id] or "").encode().split()), r.n_words - len(expected[r.doc_id]))
    report = {r.doc_id: r.kept_sha256 for r in passage_repeats.repeat_report(documents(spark, rows)).collect()}
    assert report == {i: hashlib.sha256(b" ".join(kept)).hexdigest() for i, kept in expected.items()}
    assert passage_repeats.cut_repeats(documents(spark).limit(0)).count() == 0


def test_boilerplate_lines_go_and_copied_documents_stay(spark):
    footer = "All rights are kept here"
    rows = [("\n".join([" ".join(words(i, 12)), " ".join(words(i + 900, 12)), footer]), f"site{i % 20}") for i in range(60)]
    copy = "\n".join(" ".join(words(i, 12)) for i in (2000, 2001, 2002))
    rows += [(copy, f"site{i}") for i in range(20)] + [(None, "site1"), ("", "site2"), (f"lonely\n{footer}", None)]
    df = spark.createDataFrame([(i, t, s) for i, (t, s) in enumerate(rows)], "doc_id long, text string, source string")
    cleaned = {r.doc_id: r.text for r in line_spread.remove_boilerplate(df).collect()}
    for i, (text, _) in enumerate(rows):
        assert cleaned[i] == (text and text.replace("\n" + footer, ""))
    report = {r.doc_id: r.n_removed for r in line_spread.line_report(df).collect()}
    assert report == {i: int(footer in (t or "")) for i, (t, _) in enumerate(rows)}
    assert line_spread.remove_boilerplate(df.unionByName(df)).count() == 2 * len(rows)
    assert line_spread.line_report(df.limit(0)).count() == 0


def test_copies_neither_hide_nor_make_boilerplate(spark):
    licence = "This text is under a free licence"
    page = [" ".join(words(i, 12)) for i in (3000, 3001)]
    rows = [("\n".join([" ".join(words(i, 12)), licence]), f"site{i % 10}") for i in range(40)]
    rows += [("\n".join([*page, licence]), f"site{i % 10}") for i in range(200)]
    df = spark.createDataFrame([(i, t, s) for i, (t, s) in enumerate(rows)], "doc_id long, text string, source string")
    cleaned = {r.doc_id: r.text for r in line_spread.remove_boilerplate(df).collect()}
    assert cleaned == {i: t.replace("\n" + licence, "") for i, (t, _) in enumerate(rows)}


def test_boilerplate_of_several_lines_goes_and_edited_copies_stay(spark):
    menu = [f"Go to our page {name}" for name in ("home", "news", "prices", "people", "contact", "help")]
    own = [" ".join(words(i, 40)) for i in range(60)]
    rows = [("\n".join([*menu[:3], text, *menu[3:]]), f"site{i % 20}") for i, text in enumerate(own)]
    article = [" ".join(words(4000 + i, 40)) for i in range(12)]
    copies = ["\n".join([f"As seen on site {i}", *article]) for i in range(20)]
    rows += [(text, f"site{i}") for i, text in enumerate(copies)]
    df = spark.createDataFrame([(i, t, s) for i, (t, s) in enumerate(rows)], "doc_id long, text string, source string")
    cleaned = {r.doc_id: r.text for r in line_spread.remove_boilerplate(df).collect()}
    assert cleaned == dict(enumerate(own + copies))


def test_boilerplate_shared_by_articles_that_are_on_every_site_goes(spark):
    footer = "Subscribe to our letter"
    articles = [" ".join(words(5000 + i, 30)) for i in range(8)]
    rows = [(f"{text}\n{footer}", f"site{s}") for text in articles for s in range(8)]
    rows += [(f"{text}\nOnly seven sites", f"site{s}") for s, text in enumerate(articles[:7])]
    df = spark.createDataFrame([(i if i else None, t, s, "own", "own") for i, (t, s) in enumerate(rows)],
                               "doc_id long, text string, source string, cut_lines string, document string")
    cleaned = line_spread.remove_boilerplate(df)
    assert cleaned.columns == df.columns
    assert {r.doc_id or 0: r.text for r in cleaned.collect()} == {i: t.replace("\n" + footer, "") for i, (t, _) in enumerate(rows)}


def test_boilerplate_lines_of_any_length_and_script_go(spark):
    short = ["Home", "Read more", "版权所有，保留一切权利。", "All\u00a0rights\u00a0reserved", "Print\tthis\tpage"]
    own = ["".join(words(i, 12)) for i in range(40)]
    rows = [("\n".join([*short[:2], text, "", *short[2:]]), f"site{i % 10}") for i, text in enumerate(own)]
    df = spark.createDataFrame([(i, t, s) for i, (t, s) in enumerate(rows)], "doc_id long, text string, source string")
    cleaned = {r.doc_id: r.text for r in line_spread.remove_boilerplate(df).collect()}
    assert cleaned == {i: text + "\n" for i, text in enumerate(own)}


def test_columns_with_the_names_of_helpers_stay(spark):
    df = documents(spark).withColumns({"passage_cuts": F.lit("own"), "passage_row": F.lit("own")})
    cut = passage_repeats.cut_repeats(df)
    assert cut.where("passage_cuts = 'own' and passage_row = 'own'").count() == df.count()


def test_languages_are_told_apart_on_held_out_texts(spark):
    # Letters and endings made up for two languages; the third part of the texts is in neither.
    kinds = {"aa": ("ptkaou", "ka"), "bb": ("bdgeiü", "ing"), None: ("жшщыъэ", "")}
    pick = random.Random(11)
    rows = []
    for i in range(600):
        lang = pick.choice(["aa", "bb"]) if i % 20 else None
        letters, end = kinds[lang]
        text = " ".join("".join(pick.choices(letters, k=pick.randint(2, 6))) + end for _ in range(pick.randint(5, 60)))
        rows.append((i, text.upper() if i % 7 == 0 else text, lang, "own"))
    odd = [None, "", " 12 % \n", "x" * 3_000_000]
    rows += [(1000 + i, t, "aa", "own") for i, t in enumerate(odd)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    got = language_id.language_report(df.unionByName(df)).collect()
    assert len(got) == 2 * len(rows)
    for r in got:
        assert 0 <= r.score <= 1 and r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1)
        if r.doc_id < 600:
            lang = rows[r.doc_id][2]
            assert r.typical == (lang is not None) or lang
            assert lang is None or r.lang_pred == lang
    assert [r.lang_pred for r in sorted(got, key=lambda r: r.doc_id)[-8:-2]] == ["und"] * 6
    assert language_id.language_report(df.limit(0)).count() == 0
    unlabelled = language_id.language_report(df.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in unlabelled.collect()} == {"und"}


def test_long_texts_are_counted_in_pieces(monkeypatch):
    text = "Wörter, 12 words! " * 50
    whole = language_id.gram_counts(text)
    monkeypatch.setattr(language_id, "PIECE", 90)
    assert abs(language_id.gram_counts(text) - whole).sum() <= 4 * len(text) / 90
