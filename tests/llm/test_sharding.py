"""Shards of nearly equal weight."""

from collections import defaultdict

from pyspark.sql import functions as F

from marketlens.llm import sharding


def _shards(found):
    shards = defaultdict(list)
    for row in found.collect():
        shards[row.shard].append(row)
    for rows in shards.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return shards


def test_shards_are_even_though_half_the_texts_are_copies(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PART_ROWS", 300)  # several parts in a shard
    text = F.when(F.col("id") % 2 == 0, "a copied text").otherwise(F.repeat(F.lit("x"), (F.col("id") % 90).cast("int")))
    documents = spark.range(8000).select("id", text.alias("text"), F.lit("kept").alias("slot")).withColumns(
        {"size": F.length("text").cast("long"), "key": sharding.content_key("text", "id")})
    shards = _shards(sharding.shard_rows(documents, "key", "size", 5))
    assert sorted(row.id for rows in shards.values() for row in rows) == list(range(8000))
    sizes = [sum(row.size for row in rows) for rows in shards.values()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) < 200
    # Shards follow the order of the key, and so do the slots.
    rows = [row for shard in sorted(shards) for row in sorted(shards[shard], key=lambda row: row.slot)]
    assert [row.key for row in rows] == sorted(row.key for row in rows)


def test_odd_rows(spark):
    schema = "id long, key long, weight long"
    assert sharding.shard_rows(spark.createDataFrame([], schema), "key", "weight", 4).isEmpty()
    rows = [(1, None, None), (1, None, None), (None, 5, 10), (2, 5, 10), (3, 9, 0), (4, 2**63 - 1, 10)]
    shards = _shards(sharding.shard_rows(spark.createDataFrame(rows, schema), "key", "weight", 4))
    assert sum(map(len, shards.values())) == 6 and set(shards) <= set(range(4))
    assert len({shard for shard, rows in shards.items() for row in rows if row.key == 5}) == 1
