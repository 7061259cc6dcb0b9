"""Labelling free-text advisor comments with the comment tags.

The first rule that decides wins:

1. null, a "no value" token or white space only: ``Blanks``;
2. trim and collapse each run of '#' into one, giving ``c``;
3. ``c`` without '#': the tag equal to '#' + c, else the fuzzy match of
   '#' + c, else ``Other comments``;
4. the longest tag ``c`` starts with (ignoring case);
5. the pieces of ``c`` split at runs of two or more white space characters
   that start with '#': if there are some and all are one tag, that tag;
6. ``c`` starting with '#', a word, and more words each after one white
   space character: the fuzzy match of that phrase, if any;
7. ``Other comments``.

Rules 1-6 are native expressions.  The fuzzy match is needed only for the
rows rules 3 and 6 leave open, so a single candidate column is built (null
elsewhere) and scored by one Arrow UDF call.  ``label_comments`` adds the
label to a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemetrics.config import BLANKS_LABEL, COMMENT_TAGS, FUZZY_THRESHOLD, OTHER_LABEL
from casemetrics.functions.similarity import fuzzy_tag
from casemetrics.functions.text import (
    WHITESPACE_CLASS,
    WORD_CLASS,
    collapse_hashes,
    is_blank_comment,
    ustrip,
)

LEADING_PHRASE = f"^(#{WORD_CLASS}+(?:{WHITESPACE_CLASS}{WORD_CLASS}+)*)"


def _tag_lookup(lowered: Column, tags: Sequence[str]) -> Column:
    """The configured spelling of a lower-cased tag, else null."""
    pairs = [x for t in tags for x in (F.lit(t.lower()), F.lit(t))]
    return F.try_element_at(F.create_map(*pairs), lowered)


_STAGE_COLUMNS = ("_blank", "_c", "_nohash", "_exact", "_longest", "_phrase", "_rule5", "_cand", "_fuzzy")


def label_comments(
    df: DataFrame,
    comment_col: str = "advisor_comments",
    out: str = "cleaned_comments",
    tags: Sequence[str] = COMMENT_TAGS,
    threshold: float = FUZZY_THRESHOLD,
) -> DataFrame:
    """``df`` with the label of ``comment_col`` in column ``out`` (see the module rules).

    The rules are evaluated in stages, each intermediate a column of its
    own: the cleaned text feeds a dozen tests, and staging lets every row
    compute it once inside generated code instead of once per test.
    """
    raw = F.col(comment_col)
    s1 = df.withColumns({
        "_blank": is_blank_comment(raw),
        "_c": ustrip(collapse_hashes(ustrip(raw))),
    })
    c = F.col("_c")
    lc = F.lower(c)
    longest = F.lit(None).cast("string")
    for t in sorted(tags, key=len):  # later (longer) tags override shorter ones
        longest = F.when(lc.startswith(t.lower()), F.lit(t)).otherwise(longest)
    pieces = F.filter(
        F.transform(F.split(c, f"{WHITESPACE_CLASS}{{2,}}"), lambda p: ustrip(p)),
        lambda p: p.startswith("#"),
    )
    distinct = F.array_distinct(F.transform(pieces, lambda p: F.lower(p)))
    s2 = s1.withColumns({
        "_nohash": ~c.contains("#"),
        "_exact": _tag_lookup(F.lower(F.concat(F.lit("#"), c)), tags),
        "_longest": longest,
        "_phrase": F.regexp_extract(c, LEADING_PHRASE, 1),
        "_rule5": F.when(F.size(distinct) == 1, _tag_lookup(F.element_at(distinct, 1), tags)),
    })
    blank, no_hash, exact3 = F.col("_blank"), F.col("_nohash"), F.col("_exact")
    longest, rule5, phrase = F.col("_longest"), F.col("_rule5"), F.col("_phrase")
    s3 = s2.withColumn(
        "_cand",
        F.when(blank, F.lit(None))
        .when(no_hash, F.when(exact3.isNull(), F.lower(F.concat(F.lit("#"), c))))
        .when(longest.isNull() & rule5.isNull() & (phrase != ""), F.lower(phrase)),
    )
    s4 = s3.withColumn("_fuzzy", fuzzy_tag(F.col("_cand"), tags, threshold))
    fuzzy, other = F.col("_fuzzy"), F.lit(OTHER_LABEL)
    label = (
        F.when(blank, F.lit(BLANKS_LABEL))
        .when(no_hash, F.coalesce(exact3, fuzzy, other))
        .when(longest.isNotNull(), longest)
        .when(rule5.isNotNull(), rule5)
        .when(phrase != "", F.coalesce(fuzzy, other))
        .otherwise(other)
    )
    labelled = s4.withColumn(out, label).drop(*_STAGE_COLUMNS)
    cols = []
    for name in df.columns:
        cols.append(name)
        if name == comment_col:
            cols.append(out)
    return labelled.select(*cols, *[c for c in labelled.columns if c not in cols])


def normalized_comment(comment: Column | str) -> Column:
    """Trimmed, '#' runs collapsed, '#' prefixed when absent, lower-cased."""
    raw = F.col(comment) if isinstance(comment, str) else comment
    c = collapse_hashes(ustrip(raw))
    return F.lower(F.when(c.contains("#"), c).otherwise(F.concat(F.lit("#"), c)))


def label_column_name(label: str) -> str:
    """Pivot column name of a label: '#Tool_error' -> 'tool_error'."""
    return label.lstrip("#").lower().replace(" ", "_")
