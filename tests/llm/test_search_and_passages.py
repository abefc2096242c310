"""Repeated passages, ranked search and vector codes against brute force, on rows made up here."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from lampyris.llm import decontaminate, lexical_search, repeated_passages, repeated_strings, vector_codes
from lampyris.llm.hashing import window_hashes, word_hashes

DOCS = "doc_id long, text string, row string, known long, first_id string"


def words(rng, n, size=400):
    return " ".join(f"w{rng.randrange(size)}x" for _ in range(n))


def passages():
    """Texts that share passages of 49 to 90 words, and odd rows; some columns are named like helpers."""
    rng = random.Random(8)
    shared = {n: words(rng, n) for n in (49, 50, 51, 90)}
    texts = {i: f"{words(rng, rng.randrange(5, 90))}\n{shared[rng.choice(list(shared))]}\t{words(rng, rng.randrange(5, 40))}" for i in range(40)}
    texts |= {40: texts[3], 41: texts[3].replace("\n", "  \n"), 42: None, 43: "", 44: " \n", 45: "ab " * 300, 46: "ab " * 301,
              47: "Ñandú x " * 60, 48: words(rng, 30000), 49: "c d " * 90, 50: texts[4].upper()}
    return [(i, t, "r", 7, "f") for i, t in texts.items()] + [(5, texts[5], "again", 7, "f"), (None, texts[3], None, None, None)]


def test_repeated_passages_equal_brute_force(spark):
    got = repeated_passages.drop_repeated_passages(spark.createDataFrame(passages(), DOCS).repartition(5))
    assert got.columns == [*DOCS.replace(" long", "").replace(" string", "").split(", "), "n_words", "n_removed"]
    first, split = {}, {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t, *_ in passages() if i is not None}
    for i in sorted(split):
        for k in range(len(split[i]) - 49):
            first.setdefault(tuple(split[i][k:k + 50]), i)
    rows = got.collect()
    assert len(rows) == len(passages()) and sum(r["n_removed"] for r in rows) > 1000
    for r in rows:
        own = split[r["doc_id"]] if r["doc_id"] is not None else split[3]
        gone = set()
        for k in range(len(own) - 49) if r["doc_id"] is not None else ():
            if first[tuple(own[k:k + 50])] < r["doc_id"]:
                gone |= set(range(k, k + 50))
        assert (r["n_words"], r["n_removed"]) == (len(own), len(gone)), r["doc_id"]
        assert r["text"] == " ".join(w for k, w in enumerate(own) if k not in gone)
    assert repeated_passages.drop_repeated_passages(spark.createDataFrame([], DOCS)).count() == 0


def test_sketch_never_underestimates():
    import pyarrow as pa
    rng = np.random.default_rng(2)
    own = [np.unique(rng.integers(0, 3000, 300).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) for _ in range(12)]
    times = Counter(a for anchors in own for a in anchors.tolist())
    tasks = [pa.RecordBatch.from_pydict({"doc_id": pa.array(range(i, i + 4)), "anchors": pa.array([a.tobytes() for a in own[i:i + 4]], pa.binary())})
             for i in (0, 4, 8)]
    sent = pa.Table.from_batches([b for t in tasks for b in repeated_passages._sketch_and_ask(2)([t])]).sort_by([("section", "ascending"), ("kind", "ascending")])
    found = {(d, a) for b in repeated_passages._estimate(sent.to_batches()) for d, packed in zip(b["doc_id"].to_pylist(), b["anchors"].to_pylist(), strict=True)
             for a in np.frombuffer(packed, np.uint64).tolist()}
    want = {(i, a) for i, anchors in enumerate(own) for a in anchors.tolist() if times[a] > 1}
    assert want <= found and len(found - want) < 0.02 * len(want)


def test_window_hashes_tell_windows_apart():
    values = np.array([5, 6, 7, 5, 6, 7, 8], np.uint64)
    hashes = window_hashes(values, 3)
    assert len(hashes) == 5 and hashes[0] == hashes[3] and len(set(hashes.tolist())) == 4
    assert len(window_hashes(values, 8)) == 0


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 300)  # several blocks of queries
    rng = random.Random(5)
    texts = {i: words(rng, rng.choice((3, 20, 80, 300)), 90) for i in range(400)}
    texts |= {400: None, 401: "", 402: "...", 403: texts[7], 404: texts[7], 405: words(rng, 30000, 90), 406: "É é w1X"}
    items = {1: texts[7], 2: words(rng, 30, 90), 3: "w1x w1x W2X, é", 4: None, 5: "", 6: "unknown", 7: words(rng, 60, 90)}
    docs = spark.createDataFrame([(*r, "s") for r in texts.items()], "doc_id long, text string, score string").repartition(4)
    asked = spark.createDataFrame([*items.items(), (2, items[2]), (None, "w1x")], "item_id long, text string")
    got = {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in lexical_search.best_documents(docs, asked).collect()}
    counts = {i: Counter(re.findall("[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))) for i, t in texts.items()}
    n, total, df = sum(map(bool, counts.values())), sum(c.total() for c in counts.values()), Counter(t for c in counts.values() for t in c)
    want = {}
    for item, text in items.items():
        query = Counter(re.findall("[0-9a-z\u0080-\U0010ffff]+", (text or "").replace("W", "w").replace("X", "x")))
        scored = []
        for i, c in counts.items():
            m = 75 + 25 * c.total() * n // total
            score = sum(x * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, x in query.items() if t in c)
            scored += [(-score, i)] if score else []
        want |= {(item, k + 1): (i, -score) for k, (score, i) in enumerate(sorted(scored)[:20])}
    assert got == want and {k[0] for k in want} == {1, 2, 3, 7}


def test_search_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "abc")], "item_id long, text string")
    assert lexical_search.best_documents(none, items).count() == 0
    assert lexical_search.best_documents(items.toDF("doc_id", "text"), none.toDF("item_id", "text")).count() == 0


def plain_codes(values, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    books = values[:entries].transpose(1, 0, 2).copy()
    for r in range(rounds + 1):
        codes = np.stack([((values[:, p][:, None] - books[p]) ** 2).sum(-1).argmin(1) for p in range(len(books))], 1)
        for p, e in np.ndindex(books.shape[:2]) if r < rounds else ():
            own = values[:, p][codes[:, p] == e]
            if len(own):
                books[p, e] = own.sum(0) // len(own)
    return codes, sum(((values[:, p] - books[p][codes[:, p]]) ** 2).sum(1) for p in range(len(books))), books


def test_codes_equal_plain_assignment(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=8).astype("float32").tolist(), int(i % 3) if i % 5 else None, "r") for i in range(900)]
    rows += [(i, [0.5] * 8, 1, "r") for i in range(900, 1200)]  # one common vector
    odd = [(-1, None, 1, "r"), (-2, [1.0, None] * 4, 1, "r"), (-3, [float("nan")] * 8, None, "r"), (-4, [float("inf")] * 8, 2, "r"), (-5, [], 1, "r")]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, row string").repartition(3)
    coded, books = vector_codes.compress(vectors, parts=4, entries=20)
    values = np.floor(np.array([r[1] for r in rows]) * 256).astype(np.int64).reshape(len(rows), 4, 2)
    codes, errors, want = plain_codes(values, 20, 2)
    assert (books == want).all() and coded.columns == ["vec_id", "label", "row", "code", "error"]
    got = {r["vec_id"]: r for r in vector_codes.add_label_error(coded).collect()}
    assert {i: (r["code"], r["error"]) for i, r in got.items()} == {i: ("".join(f"{c:02x}" for c in codes[i]), errors[i]) for i in range(1200)}
    for r in got.values():
        assert r["label_error"] == sum(errors[x[0]] for x in rows if x[2] == r["label"])


@pytest.mark.parametrize("rows", [[], [(3, [1.0, 2.0], 1)] * 3])
def test_codes_of_few_vectors(spark, rows):
    coded, books = vector_codes.compress(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), parts=2)
    assert [(r["code"], r["error"]) for r in coded.collect()] == [("0000", 0)] * len(rows) and books.shape[1] == len(rows)


def test_large_balls_go_to_one_entry_whole():
    rng = np.random.default_rng(4)
    points = np.concatenate([rng.integers(-40, 40, (3000, 3)), rng.integers(900, 990, (1000, 3))])
    order, balls = vector_codes.ball_tree(points)
    assert sorted(order.tolist()) == list(range(4000)) and (balls["sum"][0] == points.sum(axis=0)).all()
    book = np.array([[0, 0, 0], [950, 950, 950], [0, 0, 0]])
    codes, sums, counts = vector_codes.nearest_entries(points[order], balls, book)
    assert counts.tolist() == [3000, 1000, 0] and (sums[1] == points[3000:].sum(axis=0)).all() and (codes == (order >= 3000)).all()


def test_strings_are_searched_in_bounded_pieces(monkeypatch):
    keys, sizes = np.repeat(np.arange(30, dtype=np.uint64), 4), np.full(120, 90)
    monkeypatch.setattr(repeated_strings, "SEARCH_BYTES", 1000)
    ranges = list(repeated_strings._searches(keys, sizes))
    assert ranges[0][0] == 0 and ranges[-1][1] == 120 and all(a[1] == b[0] for a, b in zip(ranges, ranges[1:], strict=False))
    assert all((b - a) * 90 <= 1000 and a % 4 == 0 for a, b in ranges)
    assert list(repeated_strings._searches(keys[:0], sizes[:0])) == []


@pytest.mark.parametrize("seed", range(20))
def test_pivots_skip_no_item(seed, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK", 3)
    rng = np.random.default_rng(seed)
    held = [np.sort(rng.choice(40, rng.integers(1, 12), replace=False)).astype(np.uint64) for _ in range(200)]
    weights = [w / w.sum() for w in (rng.random(len(h)) ** 3 for h in held)]
    lists = decontaminate.PostingLists([()] * 200, np.concatenate(held), np.concatenate(weights), np.array([len(h) for h in held]))
    asked = rng.choice(len(lists.terms), 15, replace=False)
    want = {i: s for i, (h, w) in enumerate(zip(held, weights, strict=True)) if (s := math.fsum(w[np.isin(h, lists.terms[asked])])) >= 0.5}
    assert dict(lists.above(asked.tolist())) == want and want


def test_item_search_equals_scoring_every_item(spark, monkeypatch):
    rng = random.Random(11)
    items = [words(rng, rng.randrange(3, 60), 900) for _ in range(1500)]
    texts = [f"{words(rng, 70, 900)} {items[i]} {words(rng, 30, 900)}" for i in range(0, 1500, 60)] + [words(rng, 400, 900), "", items[3]]
    hashes, counts = word_hashes(texts)

    def search():
        found = {}
        for piece in decontaminate.index_items(list(range(1500)), items, [""] * 1500):
            for at, part, score, *_ in piece.search(hashes, counts):
                found[at, piece.parts[part][0]] = max(score, found.get((at, piece.parts[part][0]), 0))
        return found

    def pairs(text):
        return list(zip(text, text[1:], strict=False))

    split = [pairs(i.split()) for i in items]
    df, mean = Counter(w for i in split for w in set(i)), sum(map(len, split)) / 1500
    want = {}
    for n, item in enumerate(split):
        times = Counter(item)
        weight = {w: math.log1p((1500 - df[w] + 0.5) / (df[w] + 0.5)) * t * 2.2 / (t + 1.2 * (0.25 + 0.75 * len(item) / mean)) for w, t in times.items()}
        for at, text in enumerate(texts):
            own = pairs(text.split())
            score = max((sum(weight[w] for w in set(own[i:i + 128]) & weight.keys()) for i in range(0, max(1, len(own)), 64)), default=0) / sum(weight.values())
            if score >= 0.5:
                want[at, n] = score
    got = search()
    assert got.keys() == want.keys() and len(want) > 25 and all(abs(got[k] - want[k]) < 1e-9 for k in want)
    monkeypatch.setattr(decontaminate, "SEGMENT", 5000)
    assert len(list(decontaminate.index_items(list(range(1500)), items, [""] * 1500))) > 3 and search() == got
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.benchmark_hits(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(at, 60 * at) for at in range(25)} <= {(r["doc_id"], r["item_id"]) for r in found.collect()}
    empty = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.benchmark_hits(docs, empty).count() == 0 and decontaminate.drop_contaminated(docs, empty).count() == len(texts)


def test_items_of_a_word_or_two_are_found(spark):
    texts = spark.createDataFrame([(1, "A Zebra, blue"), (2, "a blue zebra"), (3, "zebras"), (4, "zebra"), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "zebra"), (2, "Blue zebra!"), (3, " ")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.benchmark_hits(texts, items).collect()}
    assert found == {(1, 1), (2, 1), (4, 1), (2, 2)}
