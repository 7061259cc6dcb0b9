"""Near-duplicate documents by SimHash and a binary trie self-join.

Fingerprints that differ in at most three of 64 bits agree on one of four 16-bit
blocks, so each distinct fingerprint goes to four groups and every close pair
meets in one.  Inside a group the fingerprints form a binary trie; node pairs are
walked together from the top, adding up differing bits, and dropped once these
exceed the limit or both sides already belong together.  Only links to each
component's smallest member leave a group; a star contraction joins them globally.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemetrics.llm.common import read, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
GROUP_ROWS = 500_000
PAIRS_AT_ONCE = 400_000
SMALL = 64
# Fingerprints with over one in so many of all rows are joined apart; there are fewer than this.
HOT_ONE_IN = 1_000


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash over word shingles: a bit is set if over half of the shingle hashes set it.

    A-Z are lower-cased and ASCII white space separates words; a shorter text is
    one shingle, a text without words has fingerprint 0.
    """
    import xxhash

    words = text.encode().lower().split()
    if not words:
        return 0
    rows = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    ones, total, digests = np.zeros(64, dtype=np.int64), 0, map(xxhash.xxh64_digest, map(b" ".join, rows), repeat(SEED))
    while part := b"".join(islice(digests, 65_536)):
        bits = np.unpackbits(np.frombuffer(part, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(bits)
    return int(np.packbits(2 * ones > total).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (64 bits as a signed long) of every text; null counts as empty."""
    def hashed(batches):
        for batch in batches:
            prints = np.fromiter((simhash(x.as_py(), shingle_words) for x in batch["text"]), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(hashed, "doc_id long, fingerprint long")


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Give linked members one label, the smallest of their components, in place."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return
        np.minimum.at(labels, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def trie_components(tries: np.ndarray, starts: np.ndarray, ends: np.ndarray, bits: int, max_bits: int) -> np.ndarray:
    """Label the members of every trie by component under links of at most ``max_bits`` differing bits.

    ``tries`` is sorted; each trie is a range of it whose members share all bits from
    ``bits`` upwards.  A trie node is a range of members with a common prefix.
    """
    labels = np.arange(len(tries))
    waiting = [(bits - 1, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while waiting:
        bit, nodes = waiting.pop()
        if nodes.shape[1] > PAIRS_AT_ONCE:
            half = nodes.shape[1] // 2
            waiting += [(bit, nodes[:, :half]), (bit, nodes[:, half:])]
            continue
        changes = np.concatenate([[0], np.cumsum(labels[1:] != labels[:-1])])
        a, a_end, b, b_end, _ = nodes
        joined = (changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1]) & (labels[a] == labels[b])
        nodes = nodes[:, ~joined]
        sizes = (nodes[1] - nodes[0]) * (nodes[3] - nodes[2])
        small = (sizes <= SMALL) | (bit < 0)
        a, a_end, b, b_end, _ = nodes[:, small]
        count = sizes[small]
        if len(count):
            pair = np.repeat(np.arange(len(count)), count)
            inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            width = (b_end - b)[pair]
            left, right = a[pair] + inside // width, b[pair] + inside % width
            close = np.bitwise_count(tries[left] ^ tries[right]) <= max_bits
            merge_labels(labels, left[close], right[close])
        nodes = nodes[:, ~small]
        if not nodes.shape[1]:
            continue
        a, a_end, b, b_end, differing = nodes
        one = np.uint64(1) << np.uint64(bit)
        above = ~((one << np.uint64(1)) - np.uint64(1))
        a_mid, b_mid = (np.searchsorted(tries, (tries[x] & above) | one) for x in (a, b))
        same = a == b
        children = np.concatenate([
            np.stack([a, a_mid, b_mid, b_end, differing + 1]),
            np.stack([a_mid, a_end, b, b_mid, differing + 1])[:, ~same],
            np.stack([a, a_mid, b, b_mid, differing]),
            np.stack([a_mid, a_end, b_mid, b_end, differing]),
        ], axis=1)
        keep = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= max_bits)
        waiting.append((bit - 1, children[:, keep]))
    return labels


def group_links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from fingerprints to the smallest member of their component, within each key.

    A key is a block number times 65536 plus the 16 bits that its fingerprints share there.
    """
    _, group, sizes = np.unique(keys, return_inverse=True, return_counts=True)
    several = sizes[group] > 1
    keys, prints = keys[several], prints[several]
    found = []
    names = np.unique(keys)
    for at in range(0, len(names), 65_536):
        part = (keys >= names[at]) & (keys <= names[min(at + 65_535, len(names) - 1)])
        own, group = prints[part], np.searchsorted(names[at:], keys[part]).astype(np.uint64)
        shift = (keys[part] >> 16 << 4).astype(np.uint64)
        low = own & ((np.uint64(1) << shift) - np.uint64(1))
        tries = group << np.uint64(48) | (own >> shift >> np.uint64(16) << shift) | low
        order = np.argsort(tries)
        tries, own = tries[order], own[order]
        starts = np.flatnonzero(np.concatenate([[True], np.diff(tries >> np.uint64(48)) > 0]))
        labels = trie_components(tries, starts, np.append(starts[1:], len(tries)), 48, max_bits)
        linked = labels != np.arange(len(labels))
        found.append((own[linked], own[labels[linked]]))
    return tuple(np.concatenate(x) if found else np.array([], np.uint64) for x in (zip(*found) if found else ((), ())))


def close_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``left, right`` that connect all distinct fingerprints within ``max_bits`` (at most 3) bits."""
    blocks = F.array(*(F.lit(b << 16) + F.shiftrightunsigned("fingerprint", 16 * b).bitwiseAND(F.lit(0xFFFF)) for b in range(4)))
    keyed = prints.select(F.explode(blocks).alias("key"), "fingerprint")

    def join(batches):
        keys, prints = np.array([], np.int64), np.array([], np.uint64)

        def linked(keys, prints):
            left, right = group_links(keys, prints, max_bits)
            return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (left, right)], names=["left", "right"])

        for batch in batches:
            keys = np.concatenate([keys, batch["key"].to_numpy()])
            prints = np.concatenate([prints, batch["fingerprint"].to_numpy().view(np.uint64)])
            whole = np.searchsorted(keys, keys[-1]) if len(keys) >= GROUP_ROWS else 0  # the last key may go on
            if whole:
                yield linked(keys[:whole], prints[:whole])
                keys, prints = keys[whole:], prints[whole:]
        if len(keys):
            yield linked(keys, prints)

    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(join, "left long, right long")


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``left, right`` links; the root is the component's smallest node.

    Alternates large-star and small-star steps, each a grouped minimum and a
    join, until the links no longer change.
    """
    links = stored(links.select(F.greatest("left", "right").alias("node"), F.least("left", "right").alias("near"))
                   .where("node <> near").distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("near", "node"))
        nearest = both.groupBy("node").agg(F.least("node", F.min("near")).alias("root"))
        large = both.join(nearest, "node").where("near > node").select(F.col("near").alias("node"), F.col("root").alias("near"))
        smallest = large.groupBy("node").agg(F.min("near").alias("root"))
        others = large.join(smallest, "node").where("near <> root").select("near", "root")
        links = stored(smallest.union(others).distinct().toDF("node", "near"), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if state == before:
            return links.withColumnRenamed("near", "root")
        before = state


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints that
    differ in at most ``max_bits`` bits.  Null and empty texts share fingerprint 0.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "distinct-fingerprints")
    roots = connected(close_links(distinct, max_bits))
    roots = roots.union(roots.select("root", "root").distinct()).toDF("fingerprint", "root")
    known = distinct.join(roots, "fingerprint")
    smallest = known.groupBy("root").agg(F.min("first").alias("component"))
    component = distinct.join(known.select("fingerprint", "root").join(smallest, "root"), "fingerprint", "left")
    component = stored(component.select("fingerprint", "copies", F.coalesce("component", "first").alias("component_id")), "components")
    rows = component.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    hot = F.col("copies") * HOT_ONE_IN > rows
    few, many = component.where(hot).withColumn("_hot", F.lit(True)), component.where(~hot)
    marked = prints.join(F.broadcast(few), "fingerprint", "left")
    rest = marked.where("_hot is null").select("doc_id", "fingerprint").join(many, "fingerprint")
    columns = ["doc_id", "fingerprint", "component_id"]
    return marked.where("_hot").select(columns).union(rest.select(columns))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    found = near_duplicates(read(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
