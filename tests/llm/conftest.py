import pytest


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Rows made up for the tests: nulls, empty and long texts, repeats, names that operators add."""
    long = "the same long sentence goes on and on without any end " * 3000
    rows = [
        (1, None, "en"), (2, "", "en"), (3, " \n\t ", None), (4, "word", "en"), (5, "word", "en"), (5, "word", "en"),
        (None, "a text without an id", None), (7, long, "en"), (8, long + "but here it stops", "en"), (9, "x" * 50_000, "fr"),
        (10, "$$$ 123 !!!", "de"), (11, "Ünï cödé \u2028 text\u0000 with <|endoftext|> inside", "de"),
    ]
    return spark.createDataFrame(
        [(*r, "s", 0, "old", 1.5) for r in rows],
        "doc_id bigint, text string, lang string, source string, n_chars int, fingerprint string, score double",
    )
