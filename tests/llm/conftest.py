import pytest

DOCUMENTS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


@pytest.fixture(scope="session")
def documents(spark):
    """A function from texts, or (id, text, source) rows, to a table of documents."""
    def made(rows):
        full = [(i, r, "a") if r is None or isinstance(r, str) else r for i, r in enumerate(rows)]
        return spark.createDataFrame([(i, t, "en", s, None if t is None else len(t)) for i, t, s in full], DOCUMENTS)
    return made
