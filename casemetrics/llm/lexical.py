"""Ranked lexical search: the documents that share the rarest terms with each text of a query set.

Scores follow BM25 in whole numbers.  Documents are dealt over shards, each with an
inverted index of the query terms.  A shard is searched term at a time, rarest first.
Once the terms that are left cannot lift a new document to the k-th best partial
score, no more accumulators are created; those that exist are completed exactly.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from casemetrics.llm.common import read, stored

BEST = 10
SHARD_DOCS = 65_536
# Query texts are searched in blocks of at most this many terms, or of one text.
BLOCK_TERMS = 200_000
COUNTED = "doc_id long, length long, terms array<int>, counts array<int>"
FOUND = "item_id long, doc_id long, score long"

# A-Z in lower case, and a space for every other ASCII character that is no letter or digit.
TERM_BYTES = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and any characters beyond ASCII, as UTF-8; only A-Z are lower-cased."""
    return (text or "").encode().translate(TERM_BYTES).split()


def query_blocks(items: DataFrame) -> Iterator[dict[int | None, Counter]]:
    """Terms of every item, in blocks of bounded size."""
    block, size = {}, 0
    for item, text in items.toLocalIterator():
        terms = Counter(terms_of(text))
        if block and size + len(terms) > BLOCK_TERMS:
            yield block
            block, size = {}, 0
        block[item] = terms
        size += len(terms)
    yield block


def count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Length in terms of every document, and how often it holds each numbered term."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches):
        number = shared.value.get
        for batch in batches:
            lengths, sizes, terms, counts = [], [0], [np.array([], np.int32)], [np.array([], np.int32)]
            for text in batch["text"]:
                words = terms_of(text.as_py())
                own = np.fromiter((n for n in map(number, words) if n is not None), np.int32)
                own, times = np.unique(own, return_counts=True)
                lengths.append(len(words))
                sizes.append(len(own))
                terms.append(own)
                counts.append(times.astype(np.int32))
            ends = pa.array(np.cumsum(sizes), pa.int32())
            lists = (pa.ListArray.from_arrays(ends, np.concatenate(x)) for x in (terms, counts))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(lengths, pa.int64()), *lists], names=["doc_id", "length", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, COUNTED)


class Shard:
    """Inverted index of some documents: for each term its documents and what it adds to their scores."""

    def __init__(self, batches: list[pa.RecordBatch], weights: np.ndarray, documents: int, terms: int):
        table = pa.Table.from_batches(batches)
        self.ids = table["doc_id"].combine_chunks()
        # Equal scores go to the smaller doc_id, a null one last: documents are numbered in that order.
        order = np.argsort(self.ids.fill_null(np.iinfo(np.int64).max).to_numpy(), kind="stable")
        self.ids = self.ids.take(pa.array(order))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        sizes = table["terms"].combine_chunks().value_lengths().to_numpy()
        term = table["terms"].combine_chunks().flatten().to_numpy()
        doc = np.repeat(place, sizes)
        often = table["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        middle = 25 + 75 * np.repeat(table["length"].to_numpy(), sizes) * documents // max(terms, 1)
        adds = weights[term] * (1_000_000_000 * often // (1_000 * often + 8 * middle))
        by_term = np.lexsort((doc, term))
        self.docs, self.adds = doc[by_term], adds[by_term]
        self.starts = np.searchsorted(term[by_term], np.arange(len(weights) + 1))

    def postings(self, term: int, times: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.starts[term], self.starts[term + 1])
        return self.docs[own], self.adds[own] * times

    def search(self, query: dict[int, int], best: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``best`` documents for a query of terms with repeats."""
        lists = sorted((self.postings(t, n) for t, n in query.items() if self.starts[t] < self.starts[t + 1]), key=lambda x: len(x[0]))
        bounds = np.cumsum([0, *(adds.max() for _, adds in reversed(lists))])[::-1]  # what the lists from here on can add
        docs, scores = np.array([], np.int64), np.array([], np.int64)
        creating = True
        for (own, adds), bound in zip(lists, bounds):
            if creating and len(scores) >= best:
                creating = bound >= np.partition(scores, -best)[-best]
            at = np.searchsorted(own, docs)
            held = at < len(own)
            held[held] = own[at[held]] == docs[held]
            scores[held] += adds[at[held]]
            if creating:
                new = np.ones(len(own), bool)
                new[at[held]] = False
                docs, scores = np.concatenate([docs, own[new]]), np.concatenate([scores, adds[new]])
        top = np.lexsort((docs, -scores))[:best]
        top = top[scores[top] > 0]
        return docs[top], scores[top]


def search_block(docs: DataFrame, block: dict[int | None, Counter], best: int) -> DataFrame:
    numbers = {term: n for n, term in enumerate(sorted(set().union(*block.values())))}
    queries = [(item, {numbers[t]: n for t, n in terms.items()}) for item, terms in block.items()]
    counted = stored(count_terms(docs, numbers), "term-counts")
    documents, terms = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.zeros(len(numbers), np.int64)
    for term, holding in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():  # one row per query term
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))

    def search(batches):
        def found(shard):
            each = [shard.search(query, best) for _, query in queries]
            names = pa.array([item for (item, _), (own, _) in zip(queries, each) for _ in own], pa.int64())
            places, scores = (pa.array(np.concatenate(x), pa.int64()) for x in zip(*each))
            return pa.RecordBatch.from_arrays([names, shard.ids.take(places), scores], names=["item_id", "doc_id", "score"])

        waiting, rows = [], 0
        for batch in batches:
            waiting.append(batch)
            rows += batch.num_rows
            if rows >= SHARD_DOCS:
                yield found(Shard(waiting, weights, documents, terms))
                waiting, rows = [], 0
        if rows:
            yield found(Shard(waiting, weights, documents, terms))

    return counted.where(F.size("terms") > 0).mapInArrow(search, FOUND)


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` highest-scoring documents (``doc_id, text``) of each item (``item_id, text``).

    Returns ``item_id, rank`` (from 1), ``doc_id, score``; scores are above 0 and ties go to
    the smaller ``doc_id``, a null one last.  Null texts have no terms.  An ``item_id``
    that is listed again counts once, with its first text in code-point order; repeated
    documents are separate candidates.  An empty table gives an empty result.
    """
    items = items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text"))
    found = None
    for block in query_blocks(items):
        part = search_block(docs, block, best)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents closest in wording to each benchmark item, to look for leaked or related texts."""
    return rank_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
