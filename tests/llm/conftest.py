import pytest


@pytest.fixture(scope="session")
def table(spark, tmp_path_factory):
    """Writes rows as a Parquet table and reads it back, as the operators get their input."""
    def make(rows, schema, files=3):
        path = str(tmp_path_factory.mktemp("table") / "rows")
        spark.createDataFrame(rows, schema).repartition(files).write.parquet(path)
        return spark.read.parquet(path)

    return make
