from inkgrade.llm.staging import run_in_partitioned_passes, staging


def test_input_is_computed_once_across_multiple_passes(spark):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    df = (
        spark.range(-20, 20, 1, 2)
        .selectExpr("id % 4 * 2 AS key")
        .mapInArrow(count_rows, "key long")
    )
    with staging(spark, "test") as materialize:
        result = run_in_partitioned_passes(
            df, "key", lambda pass_df: pass_df.groupBy("key").count(), materialize, 4
        )
        assert sorted(result.collect()) == [
            (key, 5 if key else 10) for key in range(-6, 7, 2)
        ]
    assert rows_computed.value == 40
