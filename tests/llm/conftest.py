import pytest

ODD_TEXTS = [
    None, "", " \n\t ", "one", "one two", "same text as the next row", "same text as the next row",
    "x" * 50_000, "word " * 20_000, "naïve ﬁ İstanbul ΟΔΟΣ \x1c   end", "<|endoftext|> </s> [INST] \\ [/INST]",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: null, empty, very long and repeated texts, a null source, a repeated row, clashing extra columns."""
    rows = [(i, t, "en", None if i % 4 == 0 else f"s{i % 3}", 1.0, "x") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, lang string, source string, score double, fingerprint string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
