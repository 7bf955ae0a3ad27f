import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, path string, node string, `left` string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls in any column, empty and long texts, repeated rows and ids, and
    columns named like those that the operators use inside."""
    long = " ".join(f"word{n % 977} runs{n % 31} over" for n in range(40_000))
    texts = [
        (1, "The quick brown fox jumps over the lazy dog near the quiet river bank today"), (2, None), (3, ""), (4, " \n\t "),
        (5, "?!... --- 123"), (6, "naïve café – déjà vu, größer 日本語 🎉"), (7, long), (8, "one two"), (8, "one two"), (None, "one two three"), (None, None),
        (9, "a" * 5000), (10, "The quick brown fox jumps over the lazy dog near the quiet river bank today"),
    ]
    return spark.createDataFrame([(i, t, None if i == 6 else "en", None, None, None, "p", "n", "l") for i, t in texts], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
