"""Operators on small made-up texts, odd rows included, against brute-force versions."""
import hashlib
import os
import random

import numpy as np
import pytest

from drivelab.llm import (fingerprints, html_text, near_dedup, packing, quality_rules, sentencepiece_codec,
                          toxicity, url_filter, warc)
from drivelab.llm.components import components

ODD_TEXTS = [None, "", " \n\t ", "one", "a b c d", "word " * 3000, "é漢😀 ünï", "same text of six words here", "same text of six words here"]


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, n_words string")


def test_toxicity_finds_marked_texts(spark, odd):
    rng = random.Random(1)
    # Made-up insults in made-up words.
    rows = [(i, sentence(rng, 40) + (" zorgblat" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.where("doc_id < 200").select("doc_id", "toxic"))
    got = toxicity.score_toxicity(docs, model).where("doc_id >= 200").collect()
    assert all((r.toxicity >= 0.5) == bool(r.toxic) for r in got)
    empty = toxicity.fit(docs.drop("toxic"), docs.select("doc_id", "toxic").limit(0))
    for m in (model, empty):
        assert all(0 <= r.toxicity <= 1 for r in toxicity.score_toxicity(odd, m).collect())


def test_url_rules(spark):
    rules = [url_filter.site_rule("allow", "com/"), url_filter.site_rule("block", "example.com/en/"),
             url_filter.host_word_rule("block", "casino")]
    urls = ["http://A.Example.com/en/1?x", "http://example.com/fr", "http://casino-win.org/", "http://casinos.org/", None, "no", "x://com"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)] + [(0, urls[0])], "page_id long, url string")
    got = url_filter.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got[1:]] == [
        ("a.example.com", "/en/1", "example.com/en/", "block"), ("example.com", "/fr", "com/", "allow"),
        ("casino-win.org", "/", "casino", "block"), ("casinos.org", "/", None, "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("com", "", None, "allow")]


def test_quality_rules_and_counts(spark, odd):
    rng = random.Random(2)
    rows = [(i, sentence(rng, 30).replace(" ", " *** " if i % 2 else " "), 1 - i % 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    rules = quality_rules.learn(docs.drop("quality"), docs.select("doc_id", "quality"))
    got = quality_rules.with_counts(docs).withColumn("why", quality_rules.verdict(rules)).collect()
    assert all((r.why is None) == bool(r.quality) for r in got)
    assert quality_rules.learn(docs.drop("quality"), docs.select("doc_id", "quality").limit(0)) == []
    counts = {r.doc_id: r for r in quality_rules.with_counts(odd).collect()}
    assert counts[0].n_words == 0 and counts[5].n_repeat_words == 3000 and counts[5].n_words == 3000


def test_packing_plan_places_every_piece():
    rng = np.random.default_rng(0)
    for _ in range(100):
        size = int(rng.integers(3, 50))
        lengths, counts = np.unique(rng.integers(1, size + 1, 60), return_counts=True)
        places = {}
        for n, _, items, each, sequence, offset in packing.plan_packing(
                dict(zip(lengths.tolist(), counts.tolist())), size).itertuples(index=False):
            for i in range(items):
                places.setdefault(sequence + i // each, []).append((offset + i % each * n, n))
        assert sum(map(len, places.values())) == 60
        for parts in places.values():
            end = 0
            for offset, n in sorted(parts):
                assert offset == end
                end += n
            assert end <= size


def test_packed_ids_are_the_tokenizers(spark, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.tokenize(odd, path, capacity=100).checkpoint()
    placed = packing.pack(pieces, ["doc_id", "piece"], capacity=100)
    direct = packing.Tokenizer.from_file(path)
    by = {}
    for r in placed.orderBy("doc_id", "piece").collect():
        by[r.doc_id] = by.get(r.doc_id, []) + np.frombuffer(r.ids, "<u4").tolist()
    assert by == {i: [*direct.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(ODD_TEXTS)}
    assert {r.length for r in packing.sequences(placed).collect()} <= set(range(101))


def test_main_text():
    page = ("<head><title>t</title></head><nav>menu</nav><article><h1>A &amp; B</h1><p>one<b>two</b>\n three<br>four</p>"
            "<div class='ad'>buy</div><p>end</article><div id=comments>first!</div><footer>f</footer>")
    assert html_text.main_text(page) == "A & B onetwo three four end"
    assert [html_text.main_text(x) for x in (None, "", "plain", "<!-- x")] == ["", "", "plain", ""]


def test_story_outside_of_teaser_cards():
    story = "A long story in plain words. " * 10
    page = f"<article>Teaser one</article><div><p>{story}</p></div><article>Teaser two</article>"
    assert html_text.main_text(page) == story.strip()


def test_removed_parts_do_not_cut_the_story():
    story = "A long story in plain words. " * 10
    page = (f"<div>Elsewhere</div><nav>menu</nav><div><h1>Headline</h1><div class=share>share</div><p>{story}</p>"
            "<div class=ad>buy</div><p>The end.</p></div>")
    assert html_text.main_text(page) == f"Headline {story}The end."


def test_fingerprints_share_common_runs():
    rng = random.Random(3)
    a, b = sentence(rng, 200), sentence(rng, 200)
    half = a[: len(a) // 2] + b[: len(b) // 2]
    of = fingerprints.fingerprint_text
    assert fingerprints.likeness_of(of(a), of(a)) == 1 and fingerprints.likeness_of(of(a), of(b)) < 0.05
    assert 0.4 < fingerprints.likeness_of(of(a), of(half)) < 0.6
    assert of(None) == of("") == "" and of("x") != ""


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(4)
    texts = list(ODD_TEXTS)
    for _ in range(20):
        words = sentence(rng, 60).split()
        for edits in (0, 0, 1, 2, 4):
            copy = list(words)
            for at in rng.sample(range(60), edits):
                copy[at] = "edit"
            texts.append(" ".join(copy))
    sets = [set(near_dedup.shingle_set(t).tolist()) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()} == dict(enumerate(group))
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_chain(spark):
    order = random.Random(5).sample(range(100), 100)
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert {r.component for r in components(links).collect()} == {0}


def test_warc_round_trip_with_records_inside_payloads(spark, tmp_path):
    # Made-up payloads that hold what looks like WARC records.
    fake = warc.MAGIC + "WARC-Type: response\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"
    pages = ["hello", None, fake * 3, "", "x" * 1500, "x" * 1500, warc.MAGIC, fake * 200, "tail"]
    table = spark.createDataFrame([(i, "u", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    warc.write_warc(table.coalesce(1), str(tmp_path / "w"))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
        got = {int(r.id): r for r in warc.read_warc(spark, str(tmp_path / "w")).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted(got) == list(range(len(pages)))
    assert all(got[i].payload_digest == hashlib.sha1((p or "").encode()).hexdigest() for i, p in enumerate(pages))
    assert [i for i in got if got[i].type == "revisit"] == [4] and got[4].refers_to == "5"


def test_warc_keeps_both_payloads_of_a_repeated_id(spark, tmp_path):
    # Made-up pages; the first id has a payload of its own and one that a later page repeats.
    rows = [(1, "u", "a" * 1200), (1, "u", "b" * 1200), (2, "u", "b" * 1200), (None, "u", "b" * 1200)]
    warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
    got = sorted((r.id or "", r.type, r.payload_digest == hashlib.sha1(b"b" * 1200).hexdigest())
                 for r in warc.read_warc(spark, str(tmp_path / "w")).collect())
    assert got == [("", "response", True), ("1", "response", False), ("1", "revisit", True), ("2", "response", True)]


def test_sentencepiece_parity_and_round_trip():
    codec = sentencepiece_codec.Codec(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = random.Random(7)
    texts = [t or "" for t in ODD_TEXTS] + ["".join(rng.choices("ab é漢\n  the.,", k=40)) for _ in range(300)]
    for text, (ids, same) in zip(texts, codec.encode(texts), strict=True):
        assert same and ids.tolist() == codec.original.encode(text) and codec.decode(ids) == text


@pytest.mark.parametrize("page", [
    '<div class="has-sidebar">%s</div>', '<article class="post no-sidebar">%s</article>', '<main class="no-sidebar">%s</main>',
    '<div class="post comments-open">%s</div><div class="comments">First!</div>',
    '<article>%s</article><article class="card"><p>Another story in short.</p></article>'])
def test_states_of_a_page_and_teaser_cards_leave_the_story_alone(page):
    story = "People tell of the river and its three bridges to this day. " * 3
    assert html_text.main_text("<body>" + page % f"<p>{story}</p>" + "</body>") == story.strip()
