"""Toxic texts by embeddings of character n-grams.

A text is the bag of the n-grams in its words.  Their embeddings are averaged and a
linear softmax decides; both are trained together.  Misspelled and inflected words
share most n-grams with the words the model has seen, so they count as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemetrics.llm.common import read

THRESHOLD = 0.7
HELD_OUT = 3
# The model is trained on this many labelled texts at most, half of them toxic if there
# are enough; of a long text it sees so many characters from a random place.
SAMPLE_ROWS, SAMPLE_CHARS = 10_000, 6_000
LENGTHS = range(3, 8)
BUCKETS = 2**20
# The n-grams whose frequency differs most between the classes get an embedding; others stay at zero.
TRAINED = 20_000
DIMENSIONS = 8
STEPS, BATCH, STEP, DECAY = 500, 256, 0.03, 1e-4
PERCENT = 100  # averages are taken in percent, so that a few words in a long text matter
PADDING = 100  # n-grams without a vector that every text has besides its own, so that short ones don't go to extremes
WINDOW = 65_536
SPREAD = np.uint64(0x9E3779B97F4A7C15)  # odd, well spread bits

# A-Z in lower case, and a space for every other ASCII character that is no letter or digit.
WORD_BYTES = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256)).lower()


def ngrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text numbers and buckets of all n-grams inside words, where a word includes a space at either end.

    A word that directly repeats the one before it counts once.  The texts are read as one
    stream in windows that overlap by an n-gram, so memory is bounded for texts of any length.
    """
    words = [b" %b " % b" ".join(word for word, _ in groupby(text.encode().translate(WORD_BYTES).split())) for text in texts]
    numbers, data = np.repeat(np.arange(len(words)), [len(w) for w in words]), b"".join(words)
    for at in range(0, len(data), WINDOW):
        letters = np.frombuffer(data[at : at + WINDOW + max(LENGTHS) - 1], np.uint8)
        spaces, hashed = np.cumsum(letters == 32, dtype=np.int32), np.zeros(len(letters), np.uint64)
        for n in range(1, min(max(LENGTHS), len(letters)) + 1):
            count = min(WINDOW, len(letters) - n + 1)
            hashed = (hashed[: len(letters) - n + 1] + letters[n - 1 :] + np.uint64(1)) * SPREAD
            hashed ^= hashed >> np.uint64(29)
            if n in LENGTHS:
                whole = np.flatnonzero(spaces[n - 2 : n - 2 + count] == spaces[:count])
                yield numbers[at + whole], (hashed[whole] >> np.uint64(44)).astype(np.int64)


def telling_buckets(texts: list[str], toxic: np.ndarray) -> np.ndarray:
    """Buckets whose frequency differs most between toxic and other texts, in units of its standard error."""
    counts = np.zeros((2, BUCKETS))
    for at in range(0, len(texts), BATCH):
        for text, buckets in ngrams(texts[at : at + BATCH]):
            for kind in (0, 1):
                counts[kind] += np.bincount(buckets[toxic[at + text] == kind], minlength=BUCKETS)
    totals = np.maximum(counts.sum(axis=1), 1)
    spread = np.sqrt(np.maximum(counts.sum(axis=0), 1) / totals.sum() * (1 / totals).sum())
    apart = np.abs(counts[1] / totals[1] - counts[0] / totals[0]) / spread
    return np.sort(np.argsort(-apart, kind="stable")[:TRAINED])


def shares(texts: list[str], trained: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each text, the trained n-grams and their percentage of all its n-grams: where each text starts, n-grams, percentages.

    Every text also has the constant entry ``len(trained)``.
    """
    place = np.full(BUCKETS, -1)
    place[trained] = np.arange(len(trained))
    width, totals = len(trained) + 1, np.zeros(len(texts))
    keys = [np.arange(len(texts)) * width + len(trained)]
    for text, buckets in ngrams(texts):
        totals += np.bincount(text, minlength=len(texts))
        known = place[buckets] >= 0
        keys.append(text[known] * width + place[buckets[known]])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    text, own = keys // width, keys % width
    values = np.where(own == len(trained), 1, PERCENT * counts / (PADDING + totals[text]))
    return np.searchsorted(text, np.arange(len(texts))), own, values


def train(texts: list[str], toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """What each bucket adds to the log odds of a toxic text per percent of its n-grams, and the constant part."""
    rng = np.random.default_rng(0)
    trained = telling_buckets(texts, toxic)
    order = rng.permutation(len(texts))
    batches = [order[at : at + BATCH] for at in range(0, len(order), BATCH)]
    batches = [(shares([texts[i] for i in own], trained), np.eye(2)[toxic[own]]) for own in batches]
    vectors = rng.normal(0, 0.1, (len(trained) + 1, DIMENSIONS))
    layer = rng.normal(0, 0.5, (DIMENSIONS, 2))
    weights = [vectors, layer]
    means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, STEPS + 1):
        (starts, own, values), wanted = batches[step % len(batches)]
        averages = np.add.reduceat(vectors[own] * values[:, None], starts)
        found = np.exp((raw := averages @ layer) - raw.max(axis=1, keepdims=True))
        wrong = (found / found.sum(axis=1, keepdims=True) - wanted) / len(wanted)
        text = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(own)))
        pull = (wrong @ layer.T)[text] * values[:, None]
        slopes = [np.stack([np.bincount(own, x, len(vectors)) for x in pull.T], axis=1), averages.T @ wrong]
        for w, slope, mean, square in zip(weights, slopes, means, squares):
            slope += DECAY * w
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            w -= STEP * (1 - step / STEPS) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    odds = vectors @ (layer[:, 1] - layer[:, 0])
    table = np.zeros(BUCKETS, np.float32)
    table[trained] = odds[:-1]
    return table, float(odds[-1])


def log_odds(texts: list[str], table: np.ndarray, constant: float) -> np.ndarray:
    """Log odds that each text is toxic, from the average over all its n-grams."""
    sums, totals = np.zeros(len(texts)), np.zeros(len(texts))
    for text, buckets in ngrams(texts):
        sums += np.bincount(text, table[buckets], len(texts))
        totals += np.bincount(text, minlength=len(texts))
    return constant + PERCENT * sums / (PADDING + totals)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score`` (probability of being toxic) for every row of ``docs`` (``doc_id, text``).

    Learns from ``labels`` (``doc_id, toxic``) of up to ``SAMPLE_ROWS`` documents picked by
    a hash of their id.  Null texts are scored as empty.  Without labels of both kinds
    every score is the share of toxic ones, or 0.5 if there are none.
    """
    labels = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    counts = dict(labels.groupBy("toxic").count().collect())
    rank = F.xxhash64("doc_id", F.lit("toxic"))
    few = min(counts.get(1, 0), SAMPLE_ROWS // 2)
    sample = [labels.where(F.col("toxic") == kind).orderBy(rank, "doc_id").limit(n) for kind, n in ((1, few), (0, SAMPLE_ROWS - few))]
    start = F.pmod(rank, F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1))).cast("int") + 1
    examples = docs.join(F.broadcast(sample[0].union(sample[1])), "doc_id").select(
        "toxic", F.substring(F.coalesce("text", F.lit("")), start, F.lit(SAMPLE_CHARS)))
    examples = sorted(map(tuple, examples.collect()))
    toxic = np.array([kind for kind, _ in examples], np.int64)
    if len(set(toxic.tolist())) < 2:
        share = counts.get(1, 0) / sum(counts.values()) if counts else 0.5
        return docs.select("doc_id", F.lit(share).alias("score"))
    table, constant = train([text for _, text in examples], toxic)
    # The sample holds more toxic texts than the labels do.
    constant += np.log(counts[1] / counts[0]) - np.log(toxic.sum() / (1 - toxic).sum())
    model = docs.sparkSession.sparkContext.broadcast((table, constant))

    def score(batches):
        for batch in batches:
            odds = log_odds([text or "" for text in batch["text"].to_pylist()], *model.value)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))], names=["doc_id", "score"])

    schema = docs.select("doc_id", F.lit(0.0).alias("score")).schema
    return docs.select("doc_id", "text").mapInArrow(score, schema)


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT == 1


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents; labels of a third of them are never learned from."""
    labels = read(spark, data_dir, "labels").where(~held_out())
    scored = score_toxicity(read(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
