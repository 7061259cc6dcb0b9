"""Lexical search and vector codes against plain Python, toxicity on held-out labels."""

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from casemetrics.llm import codes, lexical, toxicity

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_ranking(docs, items, best):
    """Every document scored for every item, without an index."""
    def terms(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]

    docs = [(doc, Counter(terms(text))) for doc, text in docs]
    sizes = [sum(c.values()) for _, c in docs]
    number, total = sum(n > 0 for n in sizes), sum(sizes)
    holding = Counter(t for _, c in docs for t in c)
    rows = []
    for item, text in items:
        scored = []
        for (doc, own), size in zip(docs, sizes):
            score = 0
            for term in terms(text):
                if own[term]:
                    weight = math.floor(1000 * math.log((2 * number + 2) / (2 * holding[term] + 1)))
                    score += weight * (10**9 * own[term] // (1000 * own[term] + 8 * (25 + 75 * size * number // total)))
            if score:
                scored.append((-score, doc is None, doc, item))
        rows += [(item, rank, doc, -score) for rank, (score, _, doc, item) in enumerate(sorted(scored)[:best], 1)]
    return rows


@pytest.mark.parametrize("shard, block", [(65_536, 200_000), (7, 300)])  # one of each, or many
def test_lexical_search_equals_full_scoring(spark, data_root, odd_docs, no_docs, monkeypatch, shard, block):
    monkeypatch.setattr(lexical, "SHARD_DOCS", shard)
    monkeypatch.setattr(lexical, "BLOCK_TERMS", block)
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("doc_id", "text")
    docs = docs.union(odd_docs.selectExpr("doc_id + 1000000", "text")).union(spark.createDataFrame([(None, "one two Two")], docs.schema))
    # Made-up queries: repeated terms, a word that is everywhere, no terms, nothing.
    items = [(1, "one two two THE the"), (2, "İstanbul ΟΔΟΣ naïve"), (3, "word"), (4, " .,! "), (5, None), (None, "same text as the next row")]
    items += [(100 + i, r.text[:200]) for i, r in enumerate(docs.where("doc_id < 30").orderBy("doc_id").collect())]
    asked = spark.createDataFrame(items + items[:1], "item_id long, text string")
    found = lexical.rank_documents(docs, asked).collect()
    want = plain_ranking([tuple(r) for r in docs.collect()], items, lexical.BEST)
    assert Counter(map(tuple, found)) == Counter(want)
    assert lexical.rank_documents(no_docs, asked).count() == lexical.rank_documents(docs, asked.limit(0)).count() == 0


def test_products_of_large_numbers_are_exact():
    rng = np.random.default_rng(2)
    left, right = (rng.integers(-(2**24), 2**24, (40, 100)) for _ in range(2))
    assert (codes.exact_products(left, right) == left @ right.T).all()
    rows = np.array([[5, -5], [0, 0], [2**24, -(2**24)]])
    chosen, distances = codes.nearest(rows, np.array([[1, 1], [5, -5], [5, -5], [-1, -1]]))
    assert chosen.tolist() == [1, 0, 1] and distances[:2].tolist() == [0, 2]


def test_codes_equal_plain_clustering(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=8)], i % 3 or None, "x") for i in range(500)]
    rows += [(1000 + i, [0.5] * 8, 7, "x") for i in range(300)]  # a large group of equal vectors
    odd = [(-1, None, 1, "x"), (-2, [1.0, None], 1, "x"), (-3, [float("nan")] * 8, 1, "x"), (-4, [float("-inf")] * 8, 1, "x")]
    table = spark.createDataFrame(odd + rows, "vec_id long, embedding array<float>, label int, code string")
    vectors = codes.whole_vectors(table)
    books = codes.train_codebooks(vectors, parts=4, entries=16)
    found = {r.vec_id: r for r in codes.encode_vectors(vectors, books).collect()}

    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v, _, _ in rows}
    for part in range(4):
        own = {i: v[2 * part : 2 * part + 2] for i, v in whole.items()}
        entries = [own[i] for i in sorted(own)[:16]]

        def closest(v, entries=entries):
            return min(((v[0] - e[0]) ** 2 + (v[1] - e[1]) ** 2, k) for k, e in enumerate(entries))

        for _ in range(2):
            groups = {}
            for v in own.values():
                groups.setdefault(closest(v)[1], []).append(v)
            for k, group in groups.items():
                entries[k] = [sum(x) // len(group) for x in zip(*group)]
        assert books[part].tolist() == entries
        assert all(int(found[i].code[2 * part : 2 * part + 2], 16) == closest(v)[1] for i, v in own.items())
    assert found.keys() == whole.keys()
    for i, r in found.items():
        assert r.error == ((np.array(whole[i]) - codes.decode(r.code, books)) ** 2).sum()
    assert codes.books_digest(books[:1, :2]) == hashlib.sha256(",".join(str(x) for e in books[0, :2] for x in e).encode()).hexdigest()


def test_embedding_codes_on_tables_with_gaps(spark, data_root):
    for folder in ("sf0.001", "odd"):
        found = codes.embedding_codes(spark, os.path.join(data_root, folder))
        totals = found.join(spark.read.parquet(os.path.join(data_root, folder, "embeddings.parquet")).select("vec_id", "label").distinct(), "vec_id")
        assert found.select("codebooks_sha256").distinct().count() == 1
        sums = totals.groupBy("label").agg(F.sum("error").alias("sum"), F.max("label_error").alias("most"), F.min("label_error").alias("least"))
        assert sums.count() > 1 and (folder == "odd" or sums.where("sum <> most or sum <> least").count() == 0)
    empty = codes.whole_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))
    assert codes.encode_vectors(empty, codes.train_codebooks(empty)).count() == 0


def test_toxicity_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = toxicity.document_toxicity(spark, folder).where("held_out")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    counts = {(r.toxic, r.predicted): r["count"] for r in scored.join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] >= 0.85 * (counts[1, 1] + counts[1, 0])
    assert counts.get((0, 1), 0) <= 0.01 * counts[0, 0]


def test_unseen_misspellings_and_odd_texts(spark, odd_docs, no_docs):
    # Made-up texts in which one invented insult marks the toxic ones.
    rows = [(i, f"some plain words {i} about thing number {i * 7} " + ("you grumblefox " if i % 3 == 0 else "you nice fellow ") + "and more", i % 3 == 0) for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(1000, "see, you grumblefoxx are"), (1001, "a grumblfox!"), (1002, "plain words about you")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(bad)) for i, _, bad in rows], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).where("doc_id >= 1000").collect()}
    assert scores[1000] > 0.7 and scores[1001] > 0.7 and scores[1002] < 0.3
    assert toxicity.score_toxicity(odd_docs.union(docs.selectExpr("doc_id + 50", "text", "''", "''", "1.0D", "''")), labels.selectExpr("doc_id + 50 doc_id", "toxic")).where("score is null").count() == 0
    assert {r.score for r in toxicity.score_toxicity(odd_docs, labels.limit(0)).collect()} == {0.5}
    assert toxicity.score_toxicity(no_docs, labels).count() == 0


def test_ngrams_do_not_depend_on_windows(monkeypatch):
    texts = ["", "a", "İstanbul xyz " * 50, "b" * 300, "The the THE end."]
    whole = Counter((int(t), int(b)) for text, buckets in toxicity.ngrams(texts) for t, b in zip(text, buckets))
    monkeypatch.setattr(toxicity, "WINDOW", 11)
    assert whole == Counter((int(t), int(b)) for text, buckets in toxicity.ngrams(texts) for t, b in zip(text, buckets))
    assert toxicity.log_odds(["you you you"], np.ones(toxicity.BUCKETS), 0.0) == toxicity.log_odds([" you,"], np.ones(toxicity.BUCKETS), 0.0)
