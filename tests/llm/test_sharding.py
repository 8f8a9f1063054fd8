from collections import Counter

import pytest
from pyspark.sql import functions as F

from lodgetext.llm.sharding import longest_walk, permute, shuffle_into_shards


@pytest.mark.parametrize("count", [1, 2, 3, 10, 97, 1000])
def test_permutation_is_one_to_one_and_walks_end(spark, count):
    numbers = spark.range(count).withColumnRenamed("id", "n")
    for _ in range(1 + longest_walk(spark, count, 5)):
        again = permute(numbers.withColumn("m", F.col("n")), "m", count, 5)
        first = "first" in numbers.columns
        numbers = again.withColumn("n", F.when(F.lit(first) & (F.col("n") < count), F.col("n")).otherwise(F.col("m")))
        numbers = numbers.drop("m").withColumn("first", F.lit(False))
    assert sorted(r["n"] for r in numbers.collect()) == list(range(count))


def test_shards_are_even_gapless_and_reproducible(spark):
    rows = spark.range(1003).withColumnRenamed("id", "doc_id")
    placed = {r["doc_id"]: (r["shard"], r["slot"]) for r in shuffle_into_shards(rows, 7, "doc_id").collect()}
    again = {r["doc_id"]: (r["shard"], r["slot"])
             for r in shuffle_into_shards(rows.repartition(5), 7, "doc_id").collect()}
    assert placed == again and len(set(placed.values())) == 1003
    sizes = Counter(shard for shard, _ in placed.values())
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(slot for s, slot in placed.values() if s == shard) == list(range(size))
    assert [placed[k][0] for k in range(50)] != sorted(placed[k][0] for k in range(50))


def test_odd_rows(spark, odd_docs, no_docs, repeated_docs):
    assert shuffle_into_shards(no_docs, 4, "doc_id").count() == 0
    assert shuffle_into_shards(odd_docs, 4, "doc_id").count() == odd_docs.count()
    places = [(r["shard"], r["slot"]) for r in shuffle_into_shards(repeated_docs, 4, "doc_id").collect()]
    assert len(set(places)) == 6
