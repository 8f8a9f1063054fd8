from collections import defaultdict

from lodgetext.llm.exact_dedup import drop_exact_copies, find_exact_copies

from .conftest import by_id

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_groups_match_a_dictionary(odd_docs):
    groups = defaultdict(list)
    for row in odd_docs.collect():
        groups[(row["text"] or "").translate(FOLD)].append(row["doc_id"])
    for keep, best in (("smallest", min), ("largest", max)):
        found = by_id(find_exact_copies(odd_docs, keep=keep))
        for ids in groups.values():
            for i in ids:
                assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (
                    best(ids), len(ids), i == best(ids))


def test_large_group_over_many_partitions(spark):
    docs = spark.range(600).selectExpr("id AS doc_id", "IF(id % 3 = 0, CONCAT('own ', id), 'copy') AS text")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set(coalesce, "false")
    try:
        found = find_exact_copies(docs).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set(coalesce, "true")
    copies = [r for r in found if r["group_size"] > 1]
    assert len(copies) == 400 and {r["keep_id"] for r in copies} == {1} and sum(r["kept"] for r in copies) == 1


def test_dropping_keeps_columns_and_one_row_each(odd_docs, no_docs, repeated_docs):
    kept = drop_exact_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    texts = [(r["text"] or "").translate(FOLD) for r in kept.collect()]
    assert len(texts) == len(set(texts)) == len({(r["text"] or "").translate(FOLD) for r in odd_docs.collect()})
    assert find_exact_copies(no_docs).count() == 0 and drop_exact_copies(no_docs).count() == 0
    assert sum(r["kept"] for r in find_exact_copies(repeated_docs).collect()) == 2
    assert sorted(r["doc_id"] for r in drop_exact_copies(repeated_docs).collect() if r["doc_id"]) == [1, 2]
