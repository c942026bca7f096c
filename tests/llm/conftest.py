import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """A documents table of (doc_id, text) rows."""
    def make(rows, columns="doc_id long, text string"):
        return spark.createDataFrame(rows, columns)
    return make


@pytest.fixture(scope="session")
def documents(spark, data_root):
    """Real documents: a small table and one with nulls and repeats."""
    return {name: spark.read.parquet(f"{data_root}/{name}/documents.parquet") for name in ("sf0.001", "odd")}
