from pyspark.sql import functions as F

from strayline.plans.recommender import answered


def test_answers_of_one_large_cluster_are_dealt_to_many_tasks(spark):
    surveys = spark.createDataFrame([(n, 3) for n in range(40)] + [(40, 5), (41, 8)], "sv_id long, cluster int")
    animals = spark.createDataFrame([(f"{n}", 3) for n in range(200)] + [("only", 5), ("unasked", 6)], "desertion_no string, cluster int")
    got = answered(surveys, animals, block_rows=5).withColumn("task", F.spark_partition_id()).collect()
    want = [(s, 3, f"{a}") for s in range(40) for a in range(200)] + [(40, 5, "only")]
    assert sorted((r["sv_id"], r["cluster"], r["desertion_no"]) for r in got) == sorted(want)
    tasks = [r["task"] for r in got]
    assert max(map(tasks.count, set(tasks))) < 0.7 * len(got)


def test_rows_without_a_number_and_repeated_ones_are_answered_too(spark):
    surveys = spark.createDataFrame([(1, 0), (1, 0), (2, None)], "sv_id long, cluster int")
    animals = spark.createDataFrame([("a", 0), (None, 0), ("b", None)], "desertion_no string, cluster int")
    got = [tuple(r) for r in answered(surveys, animals, block_rows=1).collect()]
    assert sorted(got, key=str) == sorted([(1, 0, "a"), (1, 0, None)] * 2, key=str)
