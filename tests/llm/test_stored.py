from txnrisk.llm.stored import ROW, numbered


def test_row_numbers_do_not_depend_on_how_the_scan_is_split(spark, tmp_path):
    path = str(tmp_path / "odd name %")
    # Small row groups, so that a file can be split.
    spark.range(60_000).repartition(3).write.option("parquet.block.size", 20_000).parquet(path)
    documents, found, splits = spark.read.parquet(path), [], set()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("128m", "30k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            rows = numbered(documents.select("*"))
            splits.add(rows.rdd.getNumPartitions())
            found.append({r["id"]: r[ROW] for r in rows.collect()})
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(splits) == 2 and rows.columns == ["id", ROW]
    assert found[0] == found[1] and len(set(found[0].values())) == 60_000
