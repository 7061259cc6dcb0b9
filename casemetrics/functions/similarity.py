"""Similarity of short texts to the comment tags (Ratcliff/Obershelp ratio).

The score of text ``s`` against tag ``t`` is ``2M / (len(s) + len(t))``,
where ``M`` counts the characters of the longest common block (earliest in
``s``, then earliest in ``t``) plus, recursively, those of the parts left
and right of it.  Python's ``difflib.SequenceMatcher`` computes exactly
this for texts this short (its junk heuristics start at 200 characters),
so the scorer is a vectorised Arrow UDF around it.

Only texts whose length can reach the threshold are ever scored; see
``candidate_length_bounds``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

SCORE_SCHEMA = "best_tag string, best_score double"


def candidate_length_bounds(tags: Sequence[str], threshold: float) -> tuple[int, int]:
    """Shortest and longest text that can score ``threshold`` against some tag.

    M never exceeds the shorter length, so the score is at most
    ``2 * min(a, b) / (a + b)``; solving for the text length gives the bounds.
    """
    lows, highs = [], []
    for t in tags:
        n = len(t)
        lows.append(math.ceil(threshold * n / (2 - threshold) - 1e-9))
        highs.append(math.floor((2 - threshold) * n / threshold + 1e-9))
    return max(1, min(lows)), max(highs)


def best_tag_scores(texts: Column, tags: Sequence[str]) -> Column:
    """Struct (best_tag, best_score) per text; null texts give nulls.

    Each Arrow batch scores its distinct texts once, since comment texts
    repeat heavily.  The UDF body imports only the standard library and
    pandas, so executors need nothing of this package on their path.
    """
    tag_list = tuple(tags)

    @pandas_udf(SCORE_SCHEMA)
    def _score(batch: pd.Series) -> pd.DataFrame:
        from difflib import SequenceMatcher as _Matcher

        lowered = [(t, t.lower()) for t in tag_list]
        scored = {}
        for text in batch.dropna().unique():
            best, best_score = None, 0.0
            for tag, low in lowered:
                score = _Matcher(None, text, low).ratio()
                if score > best_score:
                    best, best_score = tag, score
            scored[text] = (best, best_score)
        tags_out = batch.map(lambda t: scored[t][0] if isinstance(t, str) else None)
        scores_out = batch.map(lambda t: scored[t][1] if isinstance(t, str) else None)
        return pd.DataFrame({"best_tag": tags_out, "best_score": scores_out.astype("float64")})

    # Declared non-deterministic only so the optimizer never copies the call
    # (e.g. into a pushed-down filter): it is evaluated once per row.
    return _score.asNondeterministic()(texts)


def fuzzy_tag(texts: Column, tags: Sequence[str], threshold: float) -> Column:
    """The best tag when its score reaches ``threshold``, else null."""
    lo, hi = candidate_length_bounds(tags, threshold)
    n = F.length(texts)
    scored = best_tag_scores(F.when((n >= lo) & (n <= hi), texts), tags)
    return F.when(scored["best_score"] >= threshold, scored["best_tag"])
