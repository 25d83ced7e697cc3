"""Documents built by the tests: invented texts with odd rows."""

import pytest

DOCS = "doc_id long, text string, lang string, n_words string, component_id string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (id, text) pairs, with extra columns named like results."""
    def make(rows):
        return spark.createDataFrame([(i, t, "en", "x", None) for i, t in rows], DOCS)
    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    return make_docs([(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "one"), (6, "é ß"),
                      (7, "word " * 30_000), (8, "\n" * 50), (9, "x" * 100_000)])
