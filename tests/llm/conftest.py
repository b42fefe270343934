"""Small corpora for the corpus operators; all texts are made up."""

import pytest

from corpora import SCHEMA, changed, prose


@pytest.fixture(scope="session")
def documents(spark):
    """Copies, near copies, a shared passage, and odd rows: null, empty, blank and very long texts, a text
    without letters, repeated rows and a row without an id."""
    base, passage = prose(1, 300), prose(2, 70)
    rows = [(i, changed(base, i, 0.005 * (i % 8))) for i in range(1, 40)] + [(100 + i, base) for i in range(30)]
    rows += [(200 + i, f"{prose(300 + i, 60)} {passage} {prose(400 + i, 50, 'fr')}") for i in range(8)]
    rows += [(300 + i, prose(500 + i, 5 + 20 * i, "fr")) for i in range(10)]
    rows += [(400, None), (401, ""), (402, " \n\t "), (403, "one two"), (404, "one two"), (405, prose(9, 60_000)), (406, "12 34 !"), (406, "12 34 !"), (None, base)]
    return spark.createDataFrame([(*row, "x", 7) for row in rows], SCHEMA).repartition(4)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
