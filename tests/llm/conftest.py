import pytest


@pytest.fixture(scope="session")
def odd_texts(spark):
    """Rows made up for the tests: nulls, empty and repeated rows, a very long text, and columns
    with the names that operators add."""
    long = "one two three four five six seven eight nine ten " * 20_000
    rows = [(1, "plain text, once\nplain text, twice", "a", 1), (1, "plain text, once\nplain text, twice", "a", 1), (2, None, None, 2), (3, "", "b", None),
            (4, " \t\n ", "a", 4), (None, "no key", "a", 5), (6, long, "c", 6), (7, "ÄÖ 日本 ▁ \x00 😀", "", 7)]
    names = "doc_id long, text string, source string, score long"
    extra = {c: "x" for c in ("shard", "slot", "kept", "row", "host", "n_words", "passages", "labels", "lang_pred", "cell", "rank", "size")}
    from pyspark.sql import functions as F

    return spark.createDataFrame(rows, names).withColumns({k: F.lit(v) for k, v in extra.items()})
