"""License scan, conversation repair and embedding whitening against brute-force versions, odd rows included."""
import hashlib
import heapq
import random
import re

import numpy as np
import pytest

from drivelab.llm import conversation_repair as repair
from drivelab.llm import embedding_whitening, exact_spectrum, license_scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def test_license_names_are_counted_in_place(spark):
    rng = random.Random(4)
    parts = ["MIT License", "mit", "license", "CC-BY", "cc by", "Apache\nLicense", "GNU General Public License", "Ünï 漢", "x"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(200)] + [None, "", "  ", "mit license mit license"]
    docs = spark.createDataFrame([(i % 190, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, __key string")
    got = license_scan.with_licenses(docs).collect()
    assert len(got) == len(texts) and {r["__key"] for r in got} == {"kept"}

    def expected(text):
        w = words(text)
        places = [(i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(w))
                  if w[i : i + phrase.count(" ") + 1] == phrase.split(" ")]
        at = [i for i, _ in places]
        return len(w), len(at), min(at, default=None), max(at, default=None), sorted({label for _, label in places})

    for r in got:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected(r.text)
        assert set(r.base_labels) <= set(r.labels) and 0 <= r.license_score <= 1


def test_license_blocks_equal_all_windows(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)]
    notices = [(f"t{k}", " ".join(rng.sample(vocabulary, k))) for k in (1, 3, 9, 14, 25)] + [("none", "?!")]
    texts = []
    for _ in range(60):
        text = rng.choices(vocabulary, k=rng.randint(0, 80))
        for _, notice in rng.sample(notices, 2):
            copy = [w for w in words(notice) if rng.random() > 0.07]
            at = rng.randint(0, len(text))
            text[at:at] = copy
        texts.append(text)
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "key long, words array<string>")
    got = {(r.key, r.label, r.first_word): round(r.containment, 9) for r in license_scan.license_blocks(
        table, spark.createDataFrame(notices, "label string, text string")).collect()}
    expected = {}
    for key, text in enumerate(texts):
        for label, notice in notices:
            known = set(words(notice))
            span = -(-5 * len(words(notice)) // 4)
            for start in range(0, len(text), span or 1):
                share = len(known & set(text[start : start + 2 * span])) / len(known) if known else 0
                if share >= license_scan.CONTAINMENT:
                    expected[key, label, start] = round(share, 9)
    assert got == expected and len(got) > 50


def test_quoted_notice_is_found_in_edited_wrapped_text(spark):
    notice = dict(license_scan.NOTICES)["isc"]
    rng = random.Random(6)
    edited = [w for w in notice.split() if w != "fee"]
    text = " ".join(rng.choices("abcdefgh", k=500)) + "\n" + "\n".join(edited) + "\n" + " ".join(rng.choices("abcdefgh", k=500))
    docs = spark.createDataFrame([(1, text), (2, text.replace("permission", "x").replace("copyright", "y").replace("copies", "z")
                                              .replace("software", "s").replace("granted", "g"))], "doc_id long, text string")
    assert {r.doc_id: r.labels for r in license_scan.with_licenses(docs).collect()} == {1: ["isc"], 2: []}
    assert license_scan.with_licenses(docs.limit(0)).count() == 0


def cheapest(initials, faults):
    """The first repair of a search by cost, then letters."""
    after = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
    heap, done = [(0, "", 0, 0)], set()
    while True:
        cost, audit, i, state = heapq.heappop(heap)
        if i == len(initials) and state in (0, 3):
            return cost, audit
        if (i, state) in done:
            continue
        done.add((i, state))
        speaker = "a" if state == 2 else "u"
        heapq.heappush(heap, (cost + 5, audit + "I", i, after[speaker][state]))
        if i < len(initials):
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, state))
            if faults[i] not in ("blank", "duplicate"):
                extra = 5 * (faults[i] == "truncated")
                heapq.heappush(heap, (cost + extra + 1, audit + "R", i + 1, after[speaker][state]))
                if state in after.get(initials[i], {}):
                    heapq.heappush(heap, (cost + extra, audit + "K", i + 1, after[initials[i]][state]))


def test_least_audit_equals_search():
    rng = random.Random(7)
    for _ in range(2000):
        n = rng.randint(0, 9)
        initials = [rng.choice("suuaat ") for _ in range(n)]
        faults = [rng.choice([None, None, "blank", "duplicate", "truncated"]) for _ in range(n)]
        assert repair.least_audit(initials, faults) == cheapest(initials, faults)


def test_conversations_with_odd_rows(spark):
    # Made-up chat turns.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 3, "user", "Hello."), (1, 4, "assistant", "Yes\n"),
            (2, None, None, None), (3, 5, "assistant", "Fine."), (None, 1, "user", "Who?"), (None, 2, "assistant", "Me!"),
            (4, 1, "user", "Long. " * 50000), (4, 2, "assistant", "Ok.")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, edit string")
    got = {r.conv_id: r for r in repair.conversation_reports(repair.repair_conversations(turns)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert (got[1].gaps, got[1].duplicate, got[1].truncated, got[1].illegal, got[1].cost) == (1, 1, 1, 1, 6)
    # The system turn becomes the user's, the user's first the assistant's, and the others go.
    assert got[1].audit == "RRDD"
    assert (got[2].audit, got[2].blank, got[2].gaps, got[2].repaired_sha256) == ("D", 1, 0, sha(""))
    assert got[3].audit == "D" and got[3].cost == 2
    assert got[None].audit == got[4].audit == "KK"
    assert got[4].repaired_sha256 == sha("user:" + "Long. " * 50000 + "\nassistant:Ok.")
    assert repair.conversation_reports(repair.repair_conversations(turns.limit(0))).count() == 0


def test_roots_and_vectors_of_repeated_eigenvalues(spark):
    # Q diag(9, 9, 4, 0) Q for the reflection Q = 1 - vv'/2 with v = (1, 1, 1, 1).
    q = np.eye(4) - 0.5
    matrix = [[int(v) for v in row] for row in 4 * q @ np.diag([9, 9, 4, 0]) @ q]
    polynomial = exact_spectrum.characteristic_polynomial(spark, matrix)
    assert polynomial == [int(v) for v in np.round(np.poly([36, 36, 16, 0]))]
    roots = exact_spectrum.largest_roots(polynomial, 8)
    assert [float(r) for r in roots] == [36, 36, 16]
    vectors = exact_spectrum.null_space_vectors(matrix, roots)
    assert np.allclose(vectors.T @ vectors, np.eye(3), atol=1e-15)
    assert np.allclose(np.array(matrix) @ vectors, vectors * [36, 36, 16], atol=1e-13)


@pytest.mark.parametrize("scale", [1, 10**6])
def test_whitening_equals_numpy(spark, scale):
    rng = np.random.default_rng(8)
    data = rng.normal(size=(300, 10)) * np.arange(1, 11) * scale
    odd = [(1, None), (2, []), (3, [1.0]), (4, [float("nan")] * 10), (5, [None] * 10), (6, [float("inf")] * 10)]
    rows = [(i % 290, v.tolist()) for i, v in enumerate(data)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(5)
    got = embedding_whitening.whiten(table, components=4).toPandas()
    x = np.floor(data * 1024) + 100000
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert set(got.n) == {300} and len(got) == 1200 and got.identity_error.max() < 1e-9
    for component, rows_ in got.groupby("component"):
        assert np.allclose(np.sort(np.abs(rows_.whitened)), np.sort(np.abs(expected[:, component - 1])), atol=1e-8)
        assert np.allclose(rows_.explained, values[::-1][component - 1] / values.sum())
    if scale == 1:
        exact = [int(sum((300 * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0)))) for row in x]
        assert sorted(got[got.component == 1].deviation) == sorted(exact)
    assert embedding_whitening.whiten(table.where("size(embedding) = 0")).count() == 0
    assert embedding_whitening.whiten(table.where("vec_id = 3 AND size(embedding) = 1")).count() == 0
