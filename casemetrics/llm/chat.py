"""Chat formatting with a loss mask aligned to token offsets.

A conversation is rendered with a marker before and after each turn and encoded
once; the tokens whose offsets fall into an assistant's text carry the loss.
Control strings inside texts get a backslash, which reading back removes.
"""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKENIZER_FILE = "byte_bpe_50k.json"
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Openings of our markers and of other common templates' control strings, with any backslashes put in before.
CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\])")
ESCAPED = re.compile(r"([<\[])(\\*)\\(?=\||/?s>|/?INST\])")
# A longer conversation is rendered in parts of about this many characters, cut between turns.
PART_CHARS = 1_000_000
SCHEMA = "conv_id long, part int, text string, input_ids array<int>, loss_mask array<boolean>"


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\2" + "\\\\", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def chat_tokenizer(definition: str):
    from tokenizers import AddedToken, Tokenizer, processors

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens([AddedToken(x, normalized=False) for x in (TURN, TEXT, END)])
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text and the spans of the assistant's texts in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        parts += [head, body, END]
        if role == "assistant" and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def loss_mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """True for tokens that start inside a span; markers are tokens of their own, so none crosses its edge."""
    mask = np.zeros(len(offsets) + 1, dtype=np.int64)
    if spans:
        edges = np.searchsorted(offsets[:, 0], np.array(spans))
        np.add.at(mask, edges[:, 0], 1)
        np.add.at(mask, edges[:, 1], -1)
    return np.cumsum(mask)[:-1] > 0


def format_chats(rows: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Format conversations (``conv_id, turn, role, text``) for training.

    Returns ``conv_id, part, text, input_ids, loss_mask``; rows of one conversation
    lie together and in order.  Turns are taken by number, null first, equal numbers
    by role and text, repeated rows each time.  Null roles and texts count as empty.
    Rows are sorted by Spark and read as a stream, so memory holds one part at a time.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    types = [pa.int64(), pa.int32(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.bool_())]
    names = ["conv_id", "part", "text", "input_ids", "loss_mask"]

    def format_rows(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = chat_tokenizer(definition)

        def encoded(parts):
            rendered = [render(turns) for _, _, turns in parts]
            rows = []
            for (conv, part, _), (text, spans), found in zip(parts, rendered, tokenizer.encode_batch([t for t, _ in rendered])):
                mask = loss_mask(np.array(found.offsets, dtype=np.int64).reshape(-1, 2), spans)
                rows.append((conv, part, text, found.ids, mask))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        parts, waiting = [], 0  # (conversation, part number, turns) not yet encoded, and their characters
        last, number, chars = None, 0, 0
        for batch in batches:
            for conv, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if last is None or conv != last or chars > PART_CHARS:
                    if waiting > PART_CHARS:
                        yield encoded(parts)
                        parts, waiting = [], 0
                    last, number, chars = conv, number + 1 if conv == last else 0, 0
                    parts.append((conv, number, []))
                parts[-1][2].append((role, text))
                chars += len(text)
                waiting += len(text)
        if parts:
            yield encoded(parts)

    turns = rows.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(format_rows, SCHEMA)


def read_chats(chats: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Check digests of formatted chats, read from the text and from the tokens under the mask.

    ``chats`` is the result of ``format_chats`` in its order.  Returns ``conv_id, n_turns,
    turns_sha256`` (role, line feed, text, line feed of every turn), ``loss_chars, loss_sha256``
    (the unescaped text that the masked tokens decode to) and ``formatted_chars``.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read_rows(batches):
        tokenizer = chat_tokenizer(definition)
        now = None
        for batch in batches:
            done = []
            for conv, text, ids, mask in zip(*(batch[c].to_pylist() for c in ("conv_id", "text", "input_ids", "loss_mask"))):
                if now is None or now[0] != conv:
                    done += [now] if now else []
                    now = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for turn in text.split(END)[:-1]:
                    role, said = turn.removeprefix(TURN).split(TEXT)
                    now[2].update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                    now[1] += 1
                edges = np.flatnonzero(np.diff(np.concatenate([[0], np.array(mask, dtype=np.int8), [0]])))
                learned = [ids[a:b] for a, b in edges.reshape(-1, 2)]
                for said in map(unescape, tokenizer.decode_batch(learned, skip_special_tokens=False)):
                    now[3] += len(said)
                    now[4].update(said.encode())
                now[5] += len(text)
            yield digests(done)
        yield digests([now] if now else [])

    def digests(rows):
        columns = list(zip(*((c, n, t.hexdigest(), k, x.hexdigest(), f) for c, n, t, k, x, f in rows))) or [[]] * 6
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return chats.mapInArrow(read_rows, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
