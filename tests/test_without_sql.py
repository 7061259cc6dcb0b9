"""Queries that SQL cannot state (fuzzy matching, sketches, models) against brute force or held-out data."""

import re
from difflib import SequenceMatcher

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from casemetrics.functions.temporal import ntz_literal, ntz_literals

from casemetrics.config import  COMMENT_TAGS
from casemetrics.plans import comments, models
from casemetrics.plans.rate import ENRICH_EXACT_SQL
from casemetrics.sources.tables import latest_export, read_table

NA = {"", "N/A", "NA", "n/a", "#N/A", "null", "NULL", "None", "nan", "NaN"}
WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def _latest_rows(spark, data_dir, cols):
    return [r.asDict() for r in latest_export(read_table(spark, data_dir, "case_rows")).select(*cols).collect()]


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_fuzzy_scores_brute_force(spark, folder):
    sf_small = folder
    got = {r["text"]: (r["best_tag"], r["best_score"], r["matched"]) for r in comments.fuzzy_tag_scores(spark, sf_small).collect()}
    raw = [r[0] for r in read_table(spark, sf_small, "case_rows").select("advisor_comments").collect() if r[0] is not None]
    want = {}
    for v in raw:
        c = re.sub("#+", "#", v.strip(WS))
        c = (c if "#" in c else "#" + c).lower()
        if 8 <= len(c) <= 40:
            best, score = None, -1.0
            for t in COMMENT_TAGS:
                s = SequenceMatcher(None, c, t.lower()).ratio()
                if s > score:
                    best, score = t, s
            want[c] = (best, score, score >= 0.8)
    assert set(got) == set(want)
    for k, (tag, score, matched) in want.items():
        assert got[k][0] == tag and abs(got[k][1] - score) < 1e-12 and got[k][2] == matched


def test_comment_model_held_out_accuracy(spark, sf_small):
    scored = models.comment_tag_accuracy(spark, sf_small)
    r = scored.agg(
        (F.sum(F.when(F.col("rule_label") == F.col("predicted_label"), F.col("weight")).otherwise(0)) / F.sum("weight")).alias("acc"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert r["n"] > 50 and r["acc"] >= 0.9


def test_comment_model_tags_all_other_comments(spark, sf_small):
    texts = models.comment_texts(spark, sf_small)
    tagged = texts.where("rule_label <> 'Other comments'")
    # made up for the test: wordings outside the rules
    new = spark.createDataFrame([("the tool threw an error again", "Other comments", 1.0), ("needs a review please", "Other comments", 1.0)], texts.schema)
    found = {r["text"]: r["predicted_label"] for r in models.tag_texts(tagged, new).collect()}
    assert found == {"the tool threw an error again": "#Tool_error", "needs a review please": "#Review_needed"}
    assert models.comment_tag_model(spark, sf_small).count() == texts.where("rule_label = 'Other comments'").count()


def test_invalid_model_scores_newest_export(spark, sf_small):
    scored = models.invalid_case_model(spark, sf_small).cache()
    newest = read_table(spark, sf_small, "case_rows").agg(F.max("exported_at")).first()[0]
    lines = read_table(spark, sf_small, "case_rows").where(F.col("exported_at") == ntz_literal(newest)) \
        .dropDuplicates(["source_file", "line_no"]).count()
    assert scored.count() == lines
    stats = scored.agg(F.min("invalid_probability"), F.max("invalid_probability"),
                       F.avg((F.col("prediction") == F.col("label")).cast("double")), F.avg("label")).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0
    # never worse than always predicting the majority class, by more than a little
    assert stats[2] >= max(stats[3], 1 - stats[3]) - 0.05


def test_models_score_rows_after_a_query_was_observed(spark, tmp_path):
    spark.range(3).observe(Observation(), F.count(F.lit(1)).alias("rows")).collect()

    # made up for the test: questions about passwords are marked invalid
    asked = [("2026-01-05", i, f"person{i % 3}", "how do i reset my password" if i % 2 else "which queue takes this case", "Invalid andon" if i % 2 else "None")
             for i in range(20)]
    asked += [("2026-01-12", 0, "person0", "reset my password", "Invalid andon"), ("2026-01-12", 1, "person1", "which queue", "None")]
    spark.createDataFrame(asked, "day string, line_no long, requester string, question string, gap string").select(
        F.col("day").cast("timestamp_ntz").alias("exported_at"), F.concat("day", F.lit(".csv")).alias("source_file"), "line_no", "requester",
        F.lit("Returns").alias("requester_skill"), "question", "gap").write.parquet(f"{tmp_path}/case_rows.parquet")
    scored = models.invalid_case_model(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [(r["line_no"], r["label"], r["prediction"]) for r in scored] == [(0, 1.0, 1.0), (1, 0.0, 0.0)]

    # made up for the test: only two different tags
    texts = spark.createDataFrame([("tool error", "#Tool_error", 3.0), ("please review", "#Review_needed", 3.0)], "text string, rule_label string, weight double")
    assert {r["text"]: r["predicted_label"] for r in models.tag_texts(texts, texts).collect()} == {"tool error": "#Tool_error", "please review": "#Review_needed"}
