"""Packing, mixing, near duplicates, personal data, licences and fingerprints against plain Python."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from casemetrics.llm import fingerprints, licences, mixing, neardup, packing, pii


def texts_of(docs):
    return [(r[0], r[1] or "") for r in docs.select("doc_id", "text").collect()]


def test_packing_keeps_every_token_once(spark, odd_docs, no_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    rows = packing.pack_documents(odd_docs).collect()
    want = Counter()
    for doc, text in texts_of(odd_docs):
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [packing.END_ID], dtype="<u4")
        for start in range(0, len(ids), packing.SEQUENCE_TOKENS):
            part = ids[start : start + packing.SEQUENCE_TOKENS]
            want[doc, start // packing.SEQUENCE_TOKENS, start, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE_TOKENS
    assert packing.pack_documents(no_docs).count() == 0


def test_sequences_are_filled_as_far_as_lengths_allow():
    rng = random.Random(3)
    counts = Counter(rng.randint(1, 100) for _ in range(5_000))
    plan = packing.fill_sequences(dict(counts), 100)
    used = Counter()
    for times, mix in plan:
        assert sum(length * n for length, n in mix.items()) <= 100
        used.update({length: times * n for length, n in mix.items()})
    assert used == counts
    assert sum(times for times, _ in plan) <= 1.01 * sum(x * n for x, n in counts.items()) / 100 + 1


def test_mix_meets_targets_and_repeats(spark, odd_docs, no_docs):
    rng = random.Random(5)
    rows = [(i, "w " * int(rng.lognormvariate(4, 1)), "hot" if i % 3 == 0 else f"s{i % 7}") for i in range(1_500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_documents(docs)
    found = sorted(map(tuple, mixed.collect()))
    assert found == sorted(map(tuple, mixing.mix_documents(docs.repartition(5)).collect()))
    taken, target, size = defaultdict(int), {}, {}
    for _, source, words, source_size, wanted, copies, took in found:
        assert took == copies * words and 0 <= copies <= 2
        taken[source] += took
        target[source], size[source] = wanted, source_size
    # Reshare by hand what full sources cannot take.
    weights = dict(zip(sorted(size), [5, 2, 1] * 5))
    want, open_ = dict.fromkeys(size, 0.0), set(size)
    while open_:
        left = 1.5 * sum(size.values()) - sum(want[s] for s in size if s not in open_)
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] > 2 * size[s]}
        want.update({s: 2.0 * size[s] if s in full else level * weights[s] for s in open_})
        if not full:
            break
        open_ -= full
    for source in size:
        assert target[source] == pytest.approx(want[source])
        assert abs(taken[source] - target[source]) <= 0.01 * target[source]
    assert mixing.mix_documents(odd_docs).count() == odd_docs.count()
    assert mixing.mix_documents(no_docs).count() == 0


@pytest.mark.parametrize("one_in", [1_000, 30])  # all fingerprints count as very frequent, or only some
def test_near_duplicates_match_all_pairs(spark, odd_docs, no_docs, monkeypatch, one_in):
    monkeypatch.setattr(neardup, "HOT_ONE_IN", one_in)
    rng = random.Random(2)
    base = [" ".join(f"w{rng.randint(0, 400)}" for _ in range(300)) for _ in range(30)]
    texts = base + [b.replace(rng.choice(b.split()), "changed", 1) for b in base for _ in range(4)]  # near copies
    docs = spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string").unionByName(odd_docs.select("doc_id", "text"))
    rows = neardup.near_duplicates(docs).collect()
    prints = {r.doc_id: r.fingerprint & (2**64 - 1) for r in rows}
    assert prints == {doc: neardup.simhash(text) for doc, text in texts_of(docs)}
    component = {doc: doc for doc in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= neardup.MAX_BITS and component[a] > component[b]:
                    component[a], changed = component[b], True
    assert {r.doc_id: r.component_id for r in rows} == component
    assert neardup.near_duplicates(no_docs).count() == 0


def test_trie_joins_a_large_group_of_close_fingerprints():
    rng = random.Random(4)
    prints = sorted({(7 << 40) ^ sum(1 << rng.randrange(48) for _ in range(2)) for _ in range(3_000)})
    left, right = neardup.group_links(np.zeros(len(prints), np.int64), np.array(prints, np.uint64) << np.uint64(16), 3)
    assert len(left) == len(prints) - 1 and len(set(right.tolist())) == 1


# Made up for the test; the card and account numbers are common examples with valid check digits.
PERSONAL = "mail a.b@c.example, call +49 (0)30 1234567, card 4111 1111-1111 1111 or 4111111111111112, at 10.0.0.255 not 1.2.3.256, DE89 3704 0044 0532 0130 00"


def test_personal_data_positions_and_redaction(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(1, PERSONAL), (2, "ñ " + "x@y.zz " * 300), (3, "1" * 40_000), (4, "a" * 40_000)], "doc_id long, text string")
    found = pii.find_personal_data(docs.unionByName(odd_docs.select("doc_id", "text").withColumn("doc_id", F.col("doc_id") + 10)))
    rows = {r.doc_id: r for r in found.withColumn("clean", pii.redact(F.col("text"), F.col("spans"))).collect()}
    assert [(s.kind, PERSONAL[s.start : s.end]) for s in rows[1].spans] == [
        ("email", "a.b@c.example"), ("phone", "+49 (0)30 1234567"), ("card", "4111 1111-1111 1111"),
        ("ip", "10.0.0.255"), ("iban", "DE89 3704 0044 0532 0130 00")]
    assert rows[1].clean == "mail [EMAIL], call [PHONE], card [CARD] or 4111111111111112, at [IP] not 1.2.3.256, [IBAN]"
    assert [s.start for s in rows[2].spans] == [m.start() for m in re.finditer("x@", rows[2].text)]
    assert rows[2].clean == "ñ " + "[EMAIL] " * 300
    assert all(not rows[d].spans and rows[d].clean == rows[d].text for d in rows if d > 2)
    assert pii.find_personal_data(no_docs).count() == 0


def test_account_numbers_end_where_their_country_says(spark):
    # Common examples with valid check digits; the words around them are made up for the test.
    accounts = ["DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "FR14 2004 1010 0505 0001 3M02 606", "NO93 8601 1117 947",
                "MT84 MALT 0110 0001 2345 MTLC AST0 01S", "NL91ABNA0417164300", "ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034"]
    after = [" BIC COBADEFFXXX", " 2024 12", " " + accounts[0], " USD", ". Then", "", "\nA B"]
    rows = [(i, f"IBAN {account}{rest}") for i, (account, rest) in enumerate((a, r) for a in accounts for r in after)]
    found = pii.find_personal_data(spark.createDataFrame(rows + [(-1, "DE88 3704 0044 0532 0130 00 BIC")], "doc_id long, text string")).collect()
    for r in found:
        want = [] if r.doc_id < 0 else [accounts[r.doc_id // len(after)]] + accounts[:1] * (r.doc_id % len(after) == 2)
        assert [r.text[s.start : s.end] for s in r.spans if s.kind == "iban"] == want


def test_licences_found_whole_and_slightly_changed(spark, odd_docs, no_docs):
    long = next(t for t in licences.NOTICES["GPL-3.0"] if len(t) > 200)
    rows = [(1, "a b c\nReleased under the MIT License.\nd e"), (2, f"start {long.replace('modify', 'change')} end"), (3, "licensed under nothing at all, free text"),
            (4, "filler " * 5_000 + "Licensed under CC BY-NC 4.0."), (5, long.upper())]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence) for r in found} == {(1, "MIT"), (2, "GPL-3.0"), (4, "CC-BY-NC-4.0"), (5, "GPL-3.0")}
    assert licences.scan_licences(odd_docs).count() == licences.scan_licences(no_docs).count() == 0


def test_short_licence_notices_are_found_after_any_text(spark):
    short = [(licence, text) for licence, texts in licences.NOTICES.items() for text in texts if len(text.split()) <= 6]
    rows = [(100 * n + k, f"some words number {k} {k * k} {text}") for n, (_, text) in enumerate(short) for k in range(100)]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence) for r in found} == {(doc, short[doc // 100][0]) for doc, _ in rows}


def test_each_notice_is_reported_under_its_own_licence_only(spark):
    free = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    common = [("GPL-2.0", free.format("program", "General Public License", 2)), ("LGPL-2.1", free.format("library", "Lesser General Public License", "2.1")),
              ("LGPL-3.0", free.format("library", "Lesser General Public License", 3)), ("AGPL-3.0", free.format("program", "Affero General Public License", 3)),
              ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2.")]
    common += [(licence, text) for licence, texts in licences.NOTICES.items() for text in texts]
    rows = [(n, f"Some words before. {text} Some words after.") for n, (_, text) in enumerate(common)]
    rows.append((len(common), f"{common[0][1]} Parts of it: {common[3][1]}"))
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = {(n, licence) for n, (licence, _) in enumerate(common)} | {(len(common), "GPL-2.0"), (len(common), "AGPL-3.0")}
    assert {(r.doc_id, r.licence) for r in found} == want


def test_fingerprints_add_up_in_any_order(spark, odd_docs, no_docs):
    one, two, both = (fingerprints.fingerprint(t) for t in ("first line here now", "second one", "second one\nfirst line here now"))
    assert fingerprints.combine(one, two) == both == fingerprints.fingerprint("first line here now\nsecond one")
    assert fingerprints.combine(both, two, -1) == one
    pairs = fingerprints.add_fingerprint(odd_docs.select("doc_id", "text")).withColumn("same", fingerprints.likeness("fingerprint", "fingerprint"))
    assert [r.same for r in pairs.collect()] == [1.0] * odd_docs.count()
    assert fingerprints.add_fingerprint(no_docs.select("doc_id", "text")).count() == 0
