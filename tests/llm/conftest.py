import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """A table of documents from (doc_id, text) or longer rows."""

    def make(rows, schema=DOCUMENT):
        n = len(schema.split(","))
        return spark.createDataFrame([(*row, *[None] * (n - len(row))) for row in rows], schema)

    return make
