"""Learned helpers for the case reports, trained with Spark MLlib.

* ``invalid_case_model`` predicts whether a new help request will be marked
  invalid from its question text, the requester's skill and the requester's
  history in earlier exports.  It trains on every export but the newest and
  scores the newest, as it would be used on a fresh export.
* ``comment_tag_model`` learns the comment tags from the rule labels, on
  character n-grams of the normalized comment, so it can suggest tags for
  wordings the rules and fuzzy matching miss.  It trains on distinct comment
  texts (weighted by how often they occur) and is evaluated on texts held
  out by a hash of the text, so no wording is seen in both sets.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.ml import Model, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    NGram,
    OneHotEncoder,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemetrics.functions.temporal import ntz_literal
from casemetrics.functions.text import clean_text, collapse_hashes, na_to_null, norm_lower, ustrip
from casemetrics.operators.dedup import distinct_lines
from casemetrics.operators.tagging import label_comments
from casemetrics.plans.weekly import is_invalid_loose
from casemetrics.session import state_root
from casemetrics.sources import storage
from casemetrics.sources.tables import latest_export_time, read_table


def stored_model(spark: SparkSession, model: Model) -> Model:
    """A fitted model, written below the session's checkpoint folder and read back.

    A newly fitted classifier of two classes keeps a training summary that refers to the
    session, and a session that has observed metrics of any query can't be sent to tasks.
    The stored model has no summary, so it scores rows whatever the session did before.
    """
    path = f"{state_root(spark)}/models/{uuid.uuid4().hex}"
    model.save(path)
    return type(model).load(path)


def requester_history(lines: DataFrame) -> DataFrame:
    """Per (requester, export): requests and invalid requests in earlier exports.

    Rows are first reduced to one per requester and export, so the window
    runs over at most one row per export for each person, however many
    requests a person raises.
    """
    per_export = lines.groupBy("_person", "exported_at").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("label") == 1.0).alias("_inv")
    )
    w = Window.partitionBy("_person").orderBy("exported_at").rowsBetween(Window.unboundedPreceding, -1)
    return per_export.select(
        "_person", "exported_at",
        F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("prior_cases"),
        F.coalesce(F.sum("_inv").over(w), F.lit(0)).alias("prior_invalid"),
    )


def invalid_case_features(cases: DataFrame) -> DataFrame:
    lines = distinct_lines(cases).select(
        "source_file", "line_no", "exported_at",
        norm_lower(clean_text("requester")).alias("_person"),
        F.coalesce(clean_text("requester_skill"), F.lit("(none)")).alias("skill"),
        F.coalesce(na_to_null("question"), F.lit("")).alias("question"),
        is_invalid_loose(clean_text("gap")).cast("double").alias("label"),
    )
    hist = requester_history(lines)
    out = lines.join(hist, ["_person", "exported_at"], "left")
    return out.withColumns({
        "prior_cases_log": F.log1p(F.coalesce("prior_cases", F.lit(0)).cast("double")),
        "prior_invalid_rate": F.when(F.col("prior_cases") > 0, F.col("prior_invalid") / F.col("prior_cases"))
        .otherwise(F.lit(0.0)),
    })


def invalid_case_features_pipeline() -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="question", outputCol="_tokens", pattern="\\W+", toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=1 << 13),
        IDF(inputCol="_tf", outputCol="_tfidf", minDocFreq=2),
        StringIndexer(inputCol="skill", outputCol="_skill_ix", handleInvalid="keep"),
        OneHotEncoder(inputCol="_skill_ix", outputCol="_skill_vec", handleInvalid="keep"),
        VectorAssembler(inputCols=["_tfidf", "_skill_vec", "prior_cases_log", "prior_invalid_rate"],
                        outputCol="features"),
    ])


def invalid_case_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the newest export's requests from a model trained on the earlier exports.

    The feature rows are built once and kept for the fitting passes; the
    feature stages are fitted first and the training vectors cached, so each
    question is tokenized once.  The scores are written as a table below the
    session's checkpoint folder and read back, so the result no longer
    depends on the cached inputs.
    """
    cases = read_table(spark, data_dir, "case_rows")
    newest = latest_export_time(cases)
    data = invalid_case_features(cases).persist(StorageLevel.MEMORY_AND_DISK)
    vectors = None
    try:
        train = data.where(F.col("exported_at") < ntz_literal(newest))
        features = invalid_case_features_pipeline().fit(train)
        vectors = features.transform(train).select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
        classifier = LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.01)
        model = stored_model(spark, classifier.fit(vectors))
        scored = model.transform(features.transform(data.where(F.col("exported_at") == ntz_literal(newest))))
        out = f"{state_root(spark)}/invalid_case_scores/{storage.dataset_id(data_dir)}/{uuid.uuid4().hex}"
        scored.select(
            "source_file", "line_no", "exported_at", "label",
            vector_to_array("probability")[1].alias("invalid_probability"),
            "prediction",
        ).write.parquet(out)
    finally:
        if vectors is not None:
            vectors.unpersist()
        data.unpersist()
    return spark.read.parquet(out)


OTHER_LABEL = "Other comments"


def comment_text(c) -> F.Column:
    """Comment normalized for learning: trimmed, lower-cased, '#' runs collapsed."""
    return F.lower(collapse_hashes(ustrip(c)))


def comment_tag_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="rule_label", outputCol="label", stringOrderType="alphabetAsc"),
        RegexTokenizer(inputCol="text", outputCol="_chars", pattern=".", gaps=False, toLowercase=True),
        NGram(inputCol="_chars", outputCol="_grams", n=3),
        HashingTF(inputCol="_grams", outputCol="features", numFeatures=1 << 14),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           family="multinomial", maxIter=40, regParam=0.001),
    ])


def comment_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct comment texts with their rule label and number of lines; blanks left out."""
    cases = read_table(spark, data_dir, "case_rows").where(F.col("advisor_comments").isNotNull())
    labelled = label_comments(cases, out="rule_label").select(
        comment_text("advisor_comments").alias("text"), "rule_label",
    ).where((F.col("rule_label") != "Blanks") & (F.length("text") > 0))
    return labelled.groupBy("text", "rule_label").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def tag_texts(train: DataFrame, texts: DataFrame) -> DataFrame:
    """Learn tags from ``train`` and add ``predicted_label`` and ``confidence`` to ``texts``."""
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = stored_model(train.sparkSession, comment_tag_pipeline().fit(train))
    finally:
        train.unpersist()
    model.stages[0].setHandleInvalid("keep")
    to_label = F.element_at(F.array(*map(F.lit, model.stages[0].labels)), F.col("prediction").cast("int") + 1)
    return model.transform(texts).select(
        "text", "rule_label", to_label.alias("predicted_label"), "weight",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def comment_tag_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """A suggested tag for every distinct comment that the rules leave among the other comments.

    Learned from the comments that the rules could tag; ``confidence`` tells how far to trust it.
    """
    texts = comment_texts(spark, data_dir)
    other = F.col("rule_label") == OTHER_LABEL
    return tag_texts(texts.where(~other), texts.where(other))


def comment_tag_accuracy(spark: SparkSession, data_dir: str, holdout_percent: int = 20) -> DataFrame:
    """Rule label and learned tag of held-out comments that the rules could tag."""
    texts = comment_texts(spark, data_dir).where(F.col("rule_label") != OTHER_LABEL)
    held_out = F.pmod(F.xxhash64("text"), F.lit(100)) < holdout_percent
    return tag_texts(texts.where(~held_out), texts.where(held_out))
