"""Packing tokenized documents into training sequences of a fixed length.

Documents are cut into pieces of at most one sequence.  Sequences are filled by
minimum bin slack: the longest piece length still open starts a sequence and a
bitset subset-sum over the other lengths finds the fullest combination for the
rest.  The search works on the number of pieces per length, at most one entry
per token of a sequence whatever the corpus size; a combination is used as often
as the counts allow, and pieces find their place by their number within a length.
"""

from __future__ import annotations

import json
import os
import unicodedata
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemetrics.llm.common import number_rows, read, stored

SEQUENCE_TOKENS = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
KNOWN_WORDS = 1_000_000
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def word_encoder(definition: str, known: dict[str, bytes]):
    """A function from a list of texts to their token ids as little-endian 32-bit bytes.

    For tokenizers that drop white space: no token reaches across it, so each
    distinct word is encoded once and its ids are kept in ``known``.
    """
    from tokenizers import Tokenizer, normalizers

    full = Tokenizer.from_str(definition)
    quick = Tokenizer.from_str(definition)
    steps = [x["type"] for x in (json.loads(definition).get("normalizer") or {}).get("normalizers", [])]
    composed_only = steps == ["NFC", "Replace", "Lowercase"]
    if composed_only:
        # On composed text without white space, only the last step changes anything.
        quick.normalizer = normalizers.Lowercase()

    def learn(new: set[str]) -> None:
        composed = set()
        if composed_only:
            # Most batches hold composed words only, which one look at all of them shows.
            whole = unicodedata.is_normalized("NFC", " ".join(new))
            composed = new if whole else {w for w in new if unicodedata.is_normalized("NFC", w)}
        for tokenizer, words in ((quick, list(composed)), (full, list(new - composed))):
            for at in range(0, len(words), 10_000):
                part = words[at : at + 10_000]
                ids = [found.ids for found in tokenizer.encode_batch_fast(part, add_special_tokens=False)]
                data = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
                ends = accumulate((4 * len(x) for x in ids), initial=0)
                known.update((word, data[start:end]) for word, (start, end) in zip(part, pairwise(ends)))

    def encode(texts: list[str]) -> list[bytes]:
        if len(known) > KNOWN_WORDS:
            known.clear()
        known[""] = b""
        if composed_only:
            # Two letters change with their neighbours when lower-cased and are left to the tokenizer.
            texts = [x if "\u03a3" in x or "\u0130" in x else x.lower() for x in texts]
        split = [x.replace("\n", " ").split(" ") for x in texts]
        new = set().union(*split).difference(known)  # looks up the new words, not all known ones
        ended = []
        if composed_only:
            # Many new words are known ones before a full stop or comma.
            ended = [w for w in new if w[-1] in ".," and w[-2:-1].isalpha() and "\u03a3" not in w and "\u0130" not in w]
            new = new.difference(ended) | {".", ",", *(w[:-1] for w in ended)}.difference(known)
        learn(new)
        known.update((w, known[w[:-1]] + known[w[-1]]) for w in ended)
        return [b"".join(map(known.__getitem__, words)) for words in split]

    return encode


def token_pieces(
    docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """Tokenize ``doc_id, text`` and cut every document into pieces of at most one sequence.

    Each document ends with ``end_id``; a null or empty text is that one token.
    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit numbers.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    # A worker process keeps its copy of a broadcast value, so its tasks share one encoder and the words it has met.
    kept = docs.sparkSession.sparkContext.broadcast({})
    end = np.array([end_id], dtype="<u4").tobytes()
    step = 4 * sequence_tokens
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids", pa.binary())])

    def cut(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if not kept.value:
            kept.value["encode"] = word_encoder(definition, {})
        encode = kept.value["encode"]
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = []
                for doc, ids in zip(part["doc_id"].to_pylist(), encode(part["text"].to_pylist())):
                    ids += end
                    rows += [(doc, i, at // 4, len(ids[at : at + step]) // 4, ids[at : at + step])
                             for i, at in enumerate(range(0, len(ids), step))]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(cut, PIECE_SCHEMA)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """Lengths, with copies, whose sum comes closest to ``room`` from below."""
    reachable, trail = 1, []
    for length in sorted((x for x, n in counts.items() if n and x <= room), reverse=True):
        trail.append((length, reachable))
        left, step = min(counts[length], room // length), 1
        while left:
            take = min(step, left)
            reachable |= reachable << (take * length)
            left, step = left - take, 2 * step
        reachable &= (2 << room) - 1
        if reachable >> room:
            break
    total, chosen = reachable.bit_length() - 1, {}
    for length, before in reversed(trail):
        while not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + 1
            total -= length
    return chosen


def fill_sequences(counts: dict[int, int], room: int) -> list[tuple[int, dict[int, int]]]:
    """How many sequences to fill with which piece lengths, for given numbers of pieces per length."""
    counts, plan = {x: n for x, n in counts.items() if n}, []
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        mix = fullest(counts, room - longest)
        counts[longest] += 1
        mix[longest] = mix.get(longest, 0) + 1
        times = min(counts[x] // n for x, n in mix.items())
        plan.append((times, mix))
        for x, n in mix.items():
            counts[x] -= times * n
            if not counts[x]:
                del counts[x]
    return plan


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place pieces in sequences; adds ``sequence_id`` and ``offset``, keeps every other column.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``sequence_tokens``)
    and is read several times, so it should be a stored table.  Repeated rows are
    placed one by one; an empty table gives an empty result.
    """
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # one row per length
    used: dict[int, int] = {}
    places, sequence = [], 0
    for times, mix in fill_sequences(counts, sequence_tokens):
        offset = 0
        for length, copies in mix.items():
            first = used.get(length, 0)
            places.append(((length << 44) + first, first, copies, sequence, offset))
            used[length] = first + times * copies
            offset += length * copies
        sequence += times
    keys, first, copies, base, offsets = (np.array(x, dtype=np.int64) for x in zip(*sorted(places) or [(0,) * 5]))

    def place(batches):
        for batch in batches:
            length, number = (batch[c].to_numpy() for c in ("length", "_number"))
            at = np.searchsorted(keys, (length << 44) + number, side="right") - 1
            inside = number - first[at]
            yield pa.RecordBatch.from_arrays(
                [*(c for c, n in zip(batch.columns, batch.schema.names) if n != "_number"),
                 pa.array(base[at] + inside // copies[at]), pa.array(offsets[at] + inside % copies[at] * length)],
                names=[*(n for n in batch.schema.names if n != "_number"), "sequence_id", "offset"])

    numbered = number_rows(pieces, ["length"], ["doc_id", "piece"], "_number")
    schema = numbered.drop("_number").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    return numbered.mapInArrow(place, schema.schema)


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Token places of every document: which part of it stands where in which sequence.

    One row per piece: ``doc_id, piece, start, length`` (its part of the
    document's ids), ``ids_crc32`` (checksum of those ids), ``sequence_id`` and
    ``offset``.  A loader that reads sequences fetches the ids with ``token_pieces``.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = token_pieces(docs, tokenizer_file).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(stored(pieces, "pieces"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return pack_documents(read(spark, data_dir, "documents"))
