import pytest


@pytest.fixture
def texts(spark):
    """Builds a documents table from {doc_id: text}, with clashing extra columns."""
    def build(rows: list[tuple]):
        return spark.createDataFrame([(i, t, "en", "src", "x", 1) for i, t in rows], "doc_id long, text string, lang string, source string, row string, size int")

    return build
