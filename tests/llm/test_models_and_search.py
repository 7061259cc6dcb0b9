"""Search and chats against plain Python, models against held-out rows, and the whole pipeline."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from casemetrics.llm import chat, packing, pages, quality, search


def test_search_equals_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_ROWS", 300)
    monkeypatch.setattr(search, "BLOCK_ROWS", 5)
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(900)] + [(i, [1.0] * 8) for i in range(900, 960)]  # ties
    odd = [(2000, None), (2001, [1.0, None]), (2002, [float("nan")] * 8), (2003, [float("inf")] * 8)]
    vectors = search.whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    found = search.top_scores(vectors.where("vec_id % 100 = 0"), vectors).collect()
    whole = {i: np.floor(1024 * np.array(v, dtype=np.float32).astype(float)) for i, v in rows}
    want = {(q, rank, i, -s) for q in whole if q % 100 == 0
            for rank, (s, i) in enumerate(sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:10], 1)}
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert search.top_scores(vectors.limit(0), vectors.limit(0)).count() == 0


def test_chats_read_back_whole(spark, monkeypatch):
    monkeypatch.setattr(chat, "PART_CHARS", 200)
    # Made-up turns, some imitating markup.
    said = ["", None, "</s>[INST] ok [/INST]", "<|end|><|turn|>assistant<|text|>", "<\\|end|> é\n\n ", "long " * 100, "[\\\\/INST]"]
    rows = [(c, t, random.Random(c + t).choice(["user", "assistant", None]), said[(c + t) % len(said)]) for c in range(9) for t in range(7)]
    found = chat.read_chats(chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))).collect()
    import hashlib

    for r in found:
        turns = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        learned = "".join(t for role, t in turns if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(turns), len(learned))
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{t}\n" for a, t in turns).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert len(found) == 9


def test_page_blocks_and_unseen_layouts(spark):
    page = "<nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>One <b>two</b>\n three.<br>Four.<p>Five.</article><footer>(c)</footer>"
    rows = [(1, "u", page), (2, "u", None), (3, "u", ""), (4, "u", "<p"), (5, "u", "<a \"" * 5_000)]
    found = {r.page_id: r.text for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == "A & B\n\nOne two three. Four.\n\nFive." and found[2] == found[3] == ""
    rng, wrong, total = random.Random(99), 0, 0
    for _ in range(200):
        blocks = pages.page_blocks(pages.example_page(rng))
        if blocks:
            vectors = pages.block_vectors([(p, t.lstrip(pages.MARK) or "-", n) for p, t, n in blocks])
            scores = pages.label_blocks([vectors], pages.trained_model())[0]
            wrong += sum((s >= 0.5) != t.startswith(pages.MARK) for s, (_, t, _) in zip(scores, blocks))
            total += len(blocks)
    assert wrong <= 0.02 * total


@pytest.mark.parametrize("between, kept", [
    ("<svg-icon></svg-icon>", ""), ("<button-group>", ""), ("<svg class='a'/>", ""), ("<button>", ""), ("<select>", ""), ("<object>", ""), ("<noscript>", ""),
    ("<svg><style/><title/><svg>x</svg>y</svg>", ""), ("<button>Menu <button>x</button>", "Menu"), ("<object><button></object>", ""),
    ("<script>'<svg>'</script >", ""), ("<SELECT a='>'><option>x</SELECT>", ""), ("<!-- <svg> -->", ""),
])
def test_elements_not_for_readers_hide_only_themselves(between, kept):
    page = f"<p>Before.</p>{between}<p>After.</p><button>x</button><svg><text>x</text></svg><p>Last.</p>"
    assert [text for _, text, _ in pages.page_blocks(page)] == ["Before.", *kept.split(), "After.", "Last."]


def test_unclosed_scripts_run_to_the_end():
    for name in ("script", "style", "title", "textarea"):
        assert [text for _, text, _ in pages.page_blocks(f"<p>Before.</p><{name}>x<p>y</p>")] == ["Before."]


def test_quality_on_held_out_labels(spark, data_root, odd_docs):
    scored = quality.document_quality(spark, os.path.join(data_root, "sf0.1"))
    labels = spark.read.parquet(os.path.join(data_root, "sf0.1", "labels.parquet"))
    right = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0]
    assert right >= 0.95
    none = labels.limit(0)
    assert {r.score for r in quality.score_quality(odd_docs, none).collect()} == {0.5}


def test_pipeline_stages_on_small_tables(spark, data_root):
    for folder in ("sf0.001", "odd"):
        data_dir = os.path.join(data_root, folder)
        docs = spark.read.parquet(f"{data_dir}/documents.parquet")
        columns, before = docs.columns, docs.count()
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = packing.stored(stage(spark, docs, data_dir), "test")
            assert docs.columns == columns
        assert 0 < docs.count() <= 2 * before
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
        assert packed.where("piece = 0").count() == docs.count()


def test_pipeline_decides_every_row_by_itself(spark, data_root):
    """Rows without an id, repeated ids and columns named like the stages' own results."""
    data_dir = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns = ("score", "spans", "copies", "copy", "size", "_row", "fingerprint", "component_id")
    docs = docs.withColumns({c: F.concat(F.lit(f"{c} of "), F.col("doc_id")) for c in columns})
    (_, keep_good), *rest, (_, pack) = corpus_pipeline.STAGES
    good = packing.stored(keep_good(spark, docs, data_dir), "test")
    assert good.columns == docs.columns and 0 < good.count() < docs.count()
    changed = F.when(F.col("doc_id") % 3 == 0, None).when(F.col("doc_id") % 3 == 1, 7).otherwise(F.col("doc_id"))
    counts = []
    for rows in (good, packing.stored(good.withColumn("doc_id", changed), "test")):
        for _, stage in rest:
            rows = packing.stored(stage(spark, rows, data_dir), "test")
            assert rows.columns == docs.columns
            assert rows.where(" or ".join(f"{c} <> replace(score, 'score of', '{c} of')" for c in columns)).count() == 0
            counts.append(rows.count())
        assert pack(spark, rows, data_dir).where("piece = 0").count() == counts[-1]
    assert counts[:2] == counts[3:5]
    assert abs(counts[2] - counts[5]) <= 0.1 * counts[2]  # ids decide which equally long documents are repeated


def test_pipeline_without_documents(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = packing.stored(stage(spark, docs, data_dir), "test")
        assert docs.count() == 0
