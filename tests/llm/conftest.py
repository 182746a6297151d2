import pytest
from pyspark.sql import functions as F


@pytest.fixture
def texts(spark):
    """Makes a document table from (doc_id, text) rows, with extra columns whose names the operators also use."""

    def make(rows):
        df = spark.createDataFrame(rows, "doc_id long, text string")
        return df.withColumns({c: F.lit("extra") for c in ("start", "length", "count", "doc", "component", "variant", "blob", "token", "n_removed")}).repartition(3)

    return make
