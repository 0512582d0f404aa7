import pytest

#: Rows made up for the tests: nulls, blanks, repeated rows and ids, and columns that operators might add themselves.
COLUMNS = "doc_id long, text string, source string, n_chars long, row string, key string, size string, node string, taken string"


@pytest.fixture(scope="session")
def frame(spark):
    """Documents from (doc_id, text, source) tuples, with further columns whose names operators use inside."""
    def build(rows):
        return spark.createDataFrame([(*r, None, "a", "b", "c", "d", "e") for r in rows], COLUMNS)

    return build


@pytest.fixture(scope="session")
def odd_rows():
    words = " ".join(f"w{i}" for i in range(60))
    return [(1, words, "a"), (1, words, "a"), (1, words + " more", "b"), (None, words, None), (2, None, "a"), (3, "", None),
            (4, " \n\t ", "b"), (5, "one", "a"), (6, "x" * 100_000 + " " + words, "c"), (7, "word " * 30_000, "c"), (8, words, "c")]
