"""Sample sets with one very common label."""

from pyspark.sql import functions as F

from cwelake.operators import datasets as ds


def test_rare_classes_go_without_bringing_a_common_label_together(spark):
    rows = [("SAFE", i) for i in range(200)] + [("CWE-1", i) for i in range(5)] + [("CWE-2", i) for i in range(4)] + [(None, 1)] * 6
    samples = spark.createDataFrame(rows, "label string, i int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the table were too large to send around
    try:
        kept = ds.drop_rare_classes(samples)
        assert {r.label: r["count"] for r in kept.groupBy("label").count().collect()} == {"SAFE": 200, "CWE-1": 5}
        assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_first_rows_of_each_class_are_found_without_moving_code(spark, out_dir):
    rows = [(label, f"id{i % 40:02}", f"code {i}") for i in range(120) for label in ("SAFE", "CWE-1")] + [("CWE-2", "id00", "one")]
    samples = spark.createDataFrame(rows + [(None, "id00", "none")], "label string, sample_id string, code string")
    for most, expected in ((0, 0), (1, 3), (50, 101), (120, 241), (500, 241)):
        kept = ds.first_per_class(samples, "label", F.lit(most))
        want = [r for label in ("SAFE", "CWE-1", "CWE-2") for r in sorted(r for r in rows if r[0] == label)[:most]]
        assert sorted(map(tuple, kept.collect())) == sorted(want) and len(want) == expected

    samples.dropDuplicates(["label", "sample_id"]).write.parquet(f"{out_dir}/samples")
    single = spark.read.parquet(f"{out_dir}/samples")
    split = ds.split_samples(single)
    plan = split._jdf.queryExecution().executedPlan().toString().splitlines()
    assert not [line for line in plan if "code" in line and ("Exchange" in line or "ExistingRDD" in line or "Sort" in line)]
    test = {r.label: r["count"] for r in split.where("split = 'test'").groupBy("label").count().collect()}
    assert test == {"SAFE": 8, "CWE-1": 8} and split.count() == 81
