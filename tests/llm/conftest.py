import random

import pytest


@pytest.fixture()
def words():
    """A source of made-up prose: repeatable, and never the same text twice."""
    source = random.Random(5)
    known = ["".join(source.choice("abcdefghiklmnoprstuvz") for _ in range(source.randint(2, 9))) for _ in range(900)]
    return lambda count: [source.choice(known) for _ in range(count)]


@pytest.fixture()
def documents(spark):
    """Rows (doc_id, text) as a table with extra columns that operators also use as names."""
    def make(rows, **more):
        schema = "doc_id long, text string, score double, n long, id string, leaks string"
        return spark.createDataFrame([(i, t, 0.5, None, "x", None) for i, t in rows], schema)
    return make
