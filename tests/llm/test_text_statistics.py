"""Licences, aligned tokens and collocations against brute-force versions, on small tables built here with odd rows."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loancast.llm import align, collocations, licenses, queries

LOWER = {c: c + 32 for c in range(65, 91)}
# Made-up texts.
TEXTS = [
    None, "", " ", "  ", "a ", "CC BY", "cc-by 4.0, CC  by; cc:by", "All Rights\nReserved. (c) 2020", "acc by", "cc byé", "é cc by",
    "Licensed under the GNU General Public License, version 3.", "GNU Lesser General Public License v2.1 or what", "Apache License, Version 2.0",
    "▁ x", "<s> </s> <0x0A> <|endoftext|>", "日本 🦜 日本", "a\x1cb \x1c c\x85 d　 e", "a\n b \n  c\r\n\td", "\x00 don't I'll", "word " * 3000, "x" * 50_000,
    *["New York is big. New York, is new york; the  city of new york" for _ in range(6)],
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("texts"))
    rows = [(i, t, [None, "en", "und"][i % 3], "extra") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, n_words string").write.parquet(f"{path}/documents.parquet")
    return path


def phrase_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    places = [(i, label) for phrase, label in queries.LICENSE_PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(places)


def test_every_place_of_a_phrase_is_found(spark, folder):
    for r in queries.license_scan(spark, folder).collect():
        n, places = phrase_places(TEXTS[r.doc_id])
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (n, len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Released under the MIT License.", ["mit"]),
        ("the GNU Lesser General Public License, version 2.1", ["lgpl-2.1"]),
        ("GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version", ["gpl-2.0-or-later"]),
        ("under the GPL v3 or the Apache License 2.0", ["gpl-3.0", "apache-2.0"]),
        ("CC BY-NC 4.0 and cc-by-nc-sa", ["cc-by-nc-4.0", "cc-by-nc-sa"]),
        ("SPDX-License-Identifier: BSD-3-Clause", ["bsd-3-clause"]),
        ("a summit license, commit to apache tribes", []),
    ],
)
def test_the_most_telling_rule_names_a_licence(text, labels):
    assert [m["label"] for m in licenses.Scanner({}).scan(text.encode())["matches"]] == labels


def test_overlapping_places_of_a_phrase_all_count():
    found = licenses.Scanner({"a b a": "x"}).scan(b"a b a b a")
    assert [(m["first"], m["words"]) for m in found["matches"]] == [(0, 3), (2, 3)] and found["score"] == 1


@settings(max_examples=1500, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.data())
def test_a_match_always_holds_its_keywords(data):
    rule = data.draw(st.sampled_from(licenses.rules()))
    text = data.draw(st.from_regex(re.compile(rule.pattern.pattern.decode().removeprefix("(?<![^ ])").removesuffix("(?![^ ])"), re.ASCII), fullmatch=True))
    assert rule.keywords <= set(text.encode().split(b" "))


def ranges_of(ids, sizes):
    ends = np.cumsum([sizes[i] for i in ids]).tolist()
    return list(zip([0, *ends], ends, ids))


def test_tokens_are_aligned_like_by_hand(spark, folder):
    a_path, b_path = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (queries.BYTE_MODEL, queries.PIECE_MODEL)]
    a_model, b_model = Tokenizer.from_file(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path)
    a_model.encode_special_tokens = True
    a_bytes, b_bytes = align.ByteTokens(a_path).bytes, align.PieceTokens(b_path).bytes
    wanted, pairs = {}, Counter()
    for i, text in enumerate(TEXTS):
        a, b = (a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)) if text else ([], [])
        if not b"".join(a_bytes[x] for x in a) == b"".join(b_bytes[x] for x in b) == (" " + (text or "")).encode():
            a, b = [], []
        a, b = ranges_of(a, list(map(len, a_bytes))), ranges_of(b, list(map(len, b_bytes)))
        cuts = sorted({end for _, end, _ in a} & {end for _, end, _ in b})
        inside = lambda side, low, high: ",".join(str(x) for start, end, x in side if low <= start and end <= high)
        groups = [f"{inside(a, low, high)}|{inside(b, low, high)}" for low, high in zip([0, *cuts], cuts)] if len(a) < 5000 else None
        b_starts = np.array([start for start, _, _ in b])
        links = [(x, b[j][2]) for start, end, x in a for j in range(max(0, np.searchsorted(b_starts, start, "right") - 1), np.searchsorted(b_starts, end))]
        pairs.update(links)
        wanted[i] = (len(a), len(b), groups, links)
    most = Counter()
    for (_, b), n in pairs.items():
        most[b] = max(most[b], n)
    for r in queries.token_alignment(spark, folder).collect():
        n_a, n_b, groups, links = wanted[r.doc_id]
        assert (r.n_a, r.n_b, r.n_links) == (n_a, n_b, len(links))
        assert r.n_best == sum(pairs[x] == most[x[1]] for x in links) and r.count_sum == sum(pairs[x] for x in links)
        if groups is not None:
            assert r.n_groups == len(groups) and r.groups_sha256 == (hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")


def test_groups_break_only_where_both_have_ended():
    a, b = align.coalesced(np.array([2, 5, 6, 9]), np.array([1, 2, 6, 7, 8, 9]))
    assert (a.tolist(), b.tolist()) == ([0, 1, 1, 2], [0, 0, 1, 2, 2, 2])
    a, b = align.overlaps(np.array([2, 5, 6, 9]), np.array([1, 2, 6, 7, 8, 9]))
    assert list(zip(a.tolist(), b.tolist())) == [(0, 0), (0, 1), (1, 2), (2, 2), (3, 3), (3, 4), (3, 5)]


def collocations_slowly(rows, most_words, least, most, held):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + most_words, len(words)) + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p for p, a in f.items() if len(p) > 1 and a >= least}
        holds = lambda q, p: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
        kept = [p for p in candidates if not any(holds(q, p) and 100 * f[q] >= held * f[p] for q in candidates)]
        cuts = {p: min((10**6 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))) for p in kept}
        kept.sort(key=lambda p: (-cuts[p][0], -f[p], " ".join(p).encode()))
        found += [(lang, i + 1, " ".join(p), f[p], f[p[: cuts[p][1]]], f[p[cuts[p][1] :]], total[lang], cuts[p][0]) for i, p in enumerate(kept[:most])]
    return sorted(found)


@pytest.mark.parametrize(("most_words", "least", "range_places"), [(3, 3, 1 << 20), (3, 3, 64), (4, 2, 64), (2, 5, 1000)])
def test_collocations_equal_brute_force(spark, most_words, least, range_places):
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(["a", "B", "c", "of the", "x.", "y,", "é", "\x1c", "the"], rng.integers(0, 60), p=[0.3, 0.1, 0.1, 0.1, 0.1, 0.1, 0.1, 0.05, 0.05]).tolist()) for _ in range(120)]
    rows = [([None, "en", "und", "fr"][i % 4], t) for i, t in enumerate([*texts, None, "", *TEXTS[:20]])]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("count", F.lit(1))
    found = collocations.collocations(docs, most_words, least, 40, 50, range_places=range_places, chunk_bytes=500)
    assert sorted(map(tuple, found.collect())) == collocations_slowly(rows, most_words, least, 40, 50)


def test_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    a_path, b_path = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (queries.BYTE_MODEL, queries.PIECE_MODEL)]
    for found in (licenses.scanned(docs, {}), align.with_link_counts(align.aligned(docs, a_path, b_path)), collocations.collocations(docs)):
        assert found.count() == 0
