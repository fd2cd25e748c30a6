"""Document operators against brute-force versions, on small tables built here with odd rows."""

import hashlib
import os
from collections import Counter
from itertools import combinations

import pytest
import sentencepiece.sentencepiece_model_pb2
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from loancast.llm import html_text, language, linededup, mixing, pieces, queries, sharding, simhash

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, _note string"
LONG = "A line that is long enough to be counted as shared, "


def documents(spark, texts, sources=("a", "b", None)):
    rows = [(i, t, None, sources[i % len(sources)], len(t or ""), "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    base = " ".join(f"word{i}" for i in range(400))
    return [None, "", " \n ", base, base, base.replace("word7 ", "other "), base.upper(), "one", "x" * 100_000, "é" * 50, "!!! 123", *[LONG + f"v{i % 2}\n{LONG}\nown {i}" for i in range(12)]]


def test_fingerprints_and_groups_match_brute_force(spark, odd_texts):
    found = {r.doc_id: r for r in simhash.similar_documents(documents(spark, odd_texts)).collect()}

    def slow(text):
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: slow(t) for i, t in enumerate(odd_texts)}
    group = {i: i for i in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}


def test_every_pair_within_the_radius_avoids_a_mask():
    masks = simhash.covering_masks(list(range(20)), 3)
    for bits in combinations(range(20), 3):
        assert any(not mask & sum(1 << b for b in bits) for mask in masks)


def test_one_document_stays_of_each_group(spark, odd_texts):
    docs = documents(spark, odd_texts)
    kept = simhash.one_per_group(docs.union(docs))
    groups = {r.component_id for r in simhash.similar_documents(docs).collect()}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(groups)
    assert kept.columns == docs.columns


def shared_lines_slowly(docs):
    key = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\r\x0b\x0c"))
    held = {i: {key(x) for x in (t or "").split("\n")} for i, t in docs.items()}
    counts = Counter(k for keys in held.values() for k in keys)
    last = {k: max(i for i in held if k in held[i]) for k in counts}
    return {i: [x for x in (t or "").split("\n") if len(k := key(x)) < 40 or counts[k] < 5 or last[k] == i] for i, t in docs.items()}


@pytest.mark.parametrize("shard_lines", [1 << 18, 2])
def test_shared_lines_go_and_come_back(spark, odd_texts, scratch, shard_lines):
    docs = documents(spark, odd_texts)
    store = linededup.LineStore(spark, scratch, shard_lines=shard_lines)
    store.add(docs)
    texts = dict(enumerate(odd_texts))

    def check(texts):
        wanted = {i: ("\n".join(x), len((texts[i] or "").split("\n")) - len(x)) for i, x in shared_lines_slowly(texts).items()}
        assert {r.doc_id: (r.text or "", r.n_dropped) for r in store.clean(docs).collect() if r.doc_id in texts} == wanted

    check(texts)
    gone = [i for i in texts if i >= 14]
    store.remove(spark.createDataFrame([(i,) for i in gone], "doc_id bigint"))
    check({i: t for i, t in texts.items() if i < 14})
    assert store.frequent().count() == 0
    store.add(docs.where("doc_id >= 14"))
    check(texts)


def test_a_change_touches_only_the_shards_of_its_lines(spark, scratch):
    texts = [f"{LONG}{i % 40}\n{LONG}own {i}" for i in range(400)]
    store = linededup.LineStore(spark, scratch, shard_lines=50)
    store.add(documents(spark, texts))
    before, shards = dict(store.current), store.shards
    assert shards == 16 and store.frequent().count() == 40
    store.remove(spark.createDataFrame([(7,)], "doc_id bigint"))
    changed = {shard for shard in before if store.current[shard] != before[shard]}
    assert 1 <= len(changed) <= 2
    for table in ("references", "frequent", "filters"):
        assert {r.shard for r in spark.read.parquet(f"{scratch}/{table}/1").collect()} <= changed
    assert {r.n_docs for r in store.frequent().collect()} == {9, 10}
    # Twice as many lines get more shards, and everything is counted there.
    store.add(documents(spark, [f"{t}\n{LONG}new" for t in texts * 3]))
    assert store.shards > shards and store.frequent().agg({"n_docs": "max"}).first()[0] == 1200


def test_cuckoo_filter_holds_what_was_put_in_and_forgets_what_was_taken_out():
    import numpy as np

    keys = np.random.default_rng(0).integers(-(2**62), 2**62, (2, 5000))
    tags = linededup.CuckooFilter(5000)
    assert tags.insert(*keys)
    assert tags.contains(*keys).all()
    tags.delete(*keys[:, :2500])
    assert tags.contains(*keys[:, 2500:]).all()
    assert tags.contains(*keys[:, :2500]).mean() < 0.01


def test_mix_meets_targets_and_repeats(spark):
    docs = documents(spark, ["w " * (i % 7) for i in range(3000)] + [None])
    rows = mixing.mixing_plan(docs).collect()
    size = Counter()
    for r in rows:
        size[r.source] += r.size
        assert r.size == (r.doc_id % 7 if r.doc_id < 3000 else 0) and r.taken <= 2 * r.size
    total = sum(size.values())
    target = {r.source: r.target for r in rows}
    # Weights 3, 1, 2 of 1.5 times all words: "a" is held at twice its size, the rest is shared 1 to 2.
    rest = 1.5 * total - 2 * size["a"]
    assert target == pytest.approx({"a": 2 * size["a"], "b": rest / 3, None: 2 * rest / 3})
    for source, words in target.items():
        assert sum(r.taken for r in rows if r.source == source) == pytest.approx(words, rel=0.05)
    assert sorted(rows, key=str) == sorted(mixing.mixing_plan(docs).collect(), key=str)
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)


def test_shards_fit_and_are_split_only_when_needed(spark):
    docs = documents(spark, ["x" * (i % 50) for i in range(2000)] + [None, "y" * 5000])
    rows = sharding.sharded(docs, 4000).collect()
    size = Counter()
    for r in rows:
        size[r.shard] += len(r.text or "")
    assert len(rows) == 2002 and size.most_common(1)[0][1] < 5100 and size.most_common(2)[1][1] <= 4000
    for shard in size:
        assert sum(n for s, n in size.items() if s.startswith(shard[:-1])) > 4000
    # Made-up table where one key holds every row.
    same = docs.where("text is not null").selectExpr("1L AS doc_id", "text")
    size = Counter()
    for r in sharding.sharded(same, 20_000).collect():
        size[r.shard] += len(r.text)
    assert max(size.values()) <= 20_000


def test_pieces_equal_the_sentencepiece_library(spark, odd_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [*odd_texts, " a  b", "▁ x", "<s> </s>", "日本 🦜", " " * 40 + "x", "a\r\n\tb"]
    docs = documents(spark, texts)
    known = sentencepiece.SentencePieceProcessor(model_file=path)
    found = pieces.encoded(docs, path)
    for r in found.collect():
        assert r.piece_ids == (None if texts[r.doc_id] is None else known.encode(texts[r.doc_id]))
        assert r.n_pieces == len(r.piece_ids or [])
    for r in pieces.decoded(found, path).collect():
        assert r.text == (texts[r.doc_id] and texts[r.doc_id].replace("▁", " "))
    assert pieces.parity(path, [t for t in texts if t is not None]) == []


def test_piece_ids_tell_whether_the_text_comes_back(spark, scratch):
    texts = ["a  b\n", "", None, "the ▁ mark", "日本 🦜"]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r.restored for r in queries.piece_ids(spark, scratch).collect()}
    assert found == {0: True, 1: True, 2: None, 3: False, 4: True}


def test_languages_are_told_apart(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.train(docs.where("doc_id % 4 <> 2"), rows_per_language=100)
    rows = language.identified(docs.where("doc_id % 4 = 2 and lang is not null"), model).collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.95 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_text_without_letters_has_no_language(spark):
    docs = documents(spark, [None, "", "123 !?", "word"])
    one = language.train(docs.selectExpr("doc_id", "text", "'en' AS lang"))
    assert [r.lang_pred for r in language.identified(docs, one).orderBy("doc_id").collect()] == ["und", "und", "und", "en"]
    assert language.train(docs) is None
    assert {r.lang_pred for r in language.identified(docs, None).collect()} == {"und"}


# Made-up pages.
PAGE = """<html><head><title>t</title><script>var a="<p>no</p>";</script></head><body><nav><a href=/>Home</a></nav>
<div id="cookie-notice">We use cookies, you know.</div><div class=sidebar><p>Beside the text.</p></div>
<div class="text"><h1>Head</h1><p>A first   paragraph &amp; more, with
commas.<p>Short.<ul><li>one<li>two</ul><form>Mail <input></form><p>An <b>em</b>phasis, at last.</p>
<div class="comments"><p>Nice, thanks!</p></div></div><footer>&copy; us</footer></body></html>"""


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (PAGE, "Head\nA first paragraph & more, with commas.\nShort.\none\ntwo\nAn emphasis, at last."),
        (None, ""),
        ("", ""),
        ("<p>", ""),
        ("no markup", "no markup"),
        ("a < b<p>c", "a < b\nc"),
        ("<article><p>x" + "y" * 200_000, "x" + "y" * 200_000),
    ],
)
def test_main_text(html, text):
    assert html_text.main_text(html) == text


BODY = "".join(f"<p>Sentence {i}, with some words, and more of them.</p>" for i in range(4))
BODY_TEXT = "\n".join(f"Sentence {i}, with some words, and more of them." for i in range(4))


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (f"<div class='content-sidebar-wrap'><article>{BODY}</article><div class=sidebar><p>Beside.</p></div></div>", BODY_TEXT),
        (f"<div id=page class=has-sidebar><div class=post>{BODY}</div><div class=related><p>Other.</p></div></div>", BODY_TEXT),
        (f"<body><form action=x><div class=menu>Home</div><div>{BODY}</div></form>", BODY_TEXT),
        (f"<article><h2 id=related-work>Work</h2>{BODY}<section id=social-history><p>Past.</p></section></article>", f"Work\n{BODY_TEXT}\nPast."),
        (BODY.replace("<p>", "<div class=widget><p>").replace("</p>", "</p></div>"), BODY_TEXT),
        (f"<article><p class=share-price>Shares rose.</p>{BODY}<div class='menu-recipe'>Mix well.</div><div class='share-buttons'>Share this</div></article>", f"Shares rose.\n{BODY_TEXT}\nMix well."),
        (f"<body><header><h1>Site</h1></header><div class=post><header><h1>Title</h1></header>{BODY}</div></body>", f"Title\n{BODY_TEXT}"),
        (f"<body><div id=page><header><h1><a href=/>Site</a></h1></header><div class=post><h1>Title</h1>{BODY}</div></div></body>", f"Title\n{BODY_TEXT}"),
        (f"<main><article><h1>Title</h1>{BODY}</article><h2>Read next</h2><ul><li><a href=/a>Another text</a></ul></main>", f"Title\n{BODY_TEXT}"),
        (f"<main><h1>Title</h1><article>{BODY}</article><h2>Read next</h2><ul><li><a href=/a>Another text</a></ul></main>", f"Title\n{BODY_TEXT}"),
        (f"<div class=content>{BODY}</div><div class=site-info>Copyright 2020, all rights reserved.</div>", BODY_TEXT),
        (f"<div class=has-sidebar><article><p>Short, but whole.</p></article><div class=comments><article>{BODY}</article></div></div>", "Short, but whole."),
    ],
)
def test_names_do_not_hide_the_article(html, text):
    assert html_text.main_text(html) == text


LONG_TEXT = "A long part, with many words. " * 40


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (f"<div class=post><h1>Title</h1><div class=body>{BODY}</div></div>", f"Title\n{BODY_TEXT}"),
        (f"<ul><li><a href=/>Home</a></ul><div><h1>Title</h1><div><p>Lead.</p><div>{BODY}</div></div></div>", f"Title\nLead.\n{BODY_TEXT}"),
        *[(f"<div><h1>Title</h1><p>Before it.</p><{tag}>{LONG_TEXT}</{tag}><p>After it.</p></div>", f"Title\nBefore it.\n{LONG_TEXT.strip()}\nAfter it.") for tag in ("div", "pre", "blockquote")],
        (f"<div><section><h2>One</h2><p>{LONG_TEXT}</p></section><section><h2>Two</h2><p>Short.</p></section></div>", f"One\n{LONG_TEXT.strip()}\nTwo\nShort."),
    ],
)
def test_text_beside_the_longest_part_is_kept(html, text):
    assert html_text.main_text(html) == text


def test_documents_stay_when_none_has_a_language(spark):
    docs = documents(spark, ["some words", None, "", "12 !", "mots"])
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert sorted((r.doc_id, r.lang) for r in kept.collect()) == [(0, None), (4, None)]
    assert kept.columns == docs.columns


def test_a_wrong_language_is_corrected(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null")
    # Made-up mistakes: a few texts are given another text's language.
    one, other = (r.lang for r in docs.groupBy("lang").count().orderBy("lang").limit(2).collect())
    sure = language.identified(docs, language.train(docs)).where(f"lang = '{one}' and lang_pred = lang and score > 0.75").orderBy("doc_id").limit(3)
    wrong = [r.doc_id for r in sure.collect()]
    mislabelled = docs.withColumn("lang", F.when(F.col("doc_id").isin(wrong), other).otherwise(F.col("lang")))
    found = corpus_pipeline.identify_language(spark, mislabelled, "").where(F.col("doc_id").isin(wrong))
    assert wrong and {r.lang for r in found.collect()} == {one}


def test_empty_tables(spark):
    docs = documents(spark, [])
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    for found in (simhash.one_per_group(docs), linededup.without_shared_lines(docs), mixing.mixed(docs), sharding.sharded(docs, 10), pieces.encoded(docs, path), language.identified(docs, language.train(docs)), html_text.extracted(pages)):
        assert found.count() == 0


def test_kept_text_digest(spark):
    text = linededup.without_shared_lines(documents(spark, [LONG] * 5)).orderBy("doc_id").collect()
    assert [hashlib.sha256(r.text.encode()).hexdigest()[:4] for r in text] == ["e3b0"] * 4 + [hashlib.sha256(LONG.encode()).hexdigest()[:4]]


def test_extra_columns_pass_through(spark, odd_texts):
    # Made-up columns with names that an operator might use itself.
    names = ["_guess", "guess", "letters", "_copies", "copies", "_copy", "rate", "col", "_shard", "pieces", "prefix", "hash", "_kept", "lines", "id", "doc", "given", "row"]
    docs = documents(spark, odd_texts).withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in names})
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = language.train(docs.withColumn("lang", F.lit("en")))
    for found in (language.identified(docs, model), mixing.mixed(docs), sharding.sharded(docs, 1000), linededup.without_shared_lines(docs), pieces.encoded(docs, path), simhash.one_per_group(docs)):
        rows = found.select("doc_id", *names).collect()
        assert rows and all(r[name] == f"{name}{r.doc_id}" for r in rows for name in names)


def test_pieces_of_small_models_equal_the_library(tmp_path):
    texts = ["banana bananas", "", "a xyz b", " é ban日本an", "xx", "  a  b ", "zé z z", "qanan"]
    for kind in (pieces.UNIGRAM, pieces.BPE):
        for fallback in (False, True):
            # A made-up vocabulary; nothing is trained.
            proto = sentencepiece.sentencepiece_model_pb2.ModelProto()
            special = [("<unk>", pieces.UNKNOWN), ("<s>", pieces.CONTROL), ("</s>", pieces.CONTROL), *[(f"<0x{b:02X}>", pieces.BYTE) for b in range(256 * fallback)]]
            words = ["▁a", "an", "ban", "▁ban", "ana", "▁", "a", "b", "n", "s", "as", "é"]
            for piece, score, of in [*((p, 0, t) for p, t in special), *((p, -1 - 0.7 * i, pieces.NORMAL) for i, p in enumerate(words))]:
                proto.pieces.add(piece=piece, score=score, type=of)
            proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback, proto.trainer_spec.unk_surface = kind, fallback, " ⁇ "
            proto.normalizer_spec.name, proto.normalizer_spec.remove_extra_whitespaces = "identity", False
            path = tmp_path / f"{kind}-{fallback}.model"
            path.write_bytes(proto.SerializeToString())
            assert pieces.parity(str(path), texts) == []
