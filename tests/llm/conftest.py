import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, id long, node long, size long"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table of texts, numbered from 0; it also has columns named like the operators' own."""
    def make(texts, ids=None, source="a"):
        rows = [(i, t, "en", source, None, 7, 7, 7) for i, t in zip(ids or range(len(texts)), texts, strict=True)]
        return spark.createDataFrame(rows, COLUMNS).repartition(3)

    return make
