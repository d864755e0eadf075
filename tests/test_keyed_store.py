"""Tables in hash buckets: what an upsert touches, growth, and writes that are cut short. Rows are made up."""

import os

from pyspark.sql import functions as F

from shopflow.entities import PRODUCT
from shopflow.sinks import keyed_store, versioned
from shopflow.streaming import jobs

SCHEMA = "id int, seq int, v string"


def rows(spark, keys, seq, v):
    return spark.createDataFrame([(k, seq, v) for k in keys], SCHEMA)


def content(spark, path):
    return {r.id: (r.seq, r.v) for r in keyed_store.read(spark, path).collect()}


def test_an_upsert_reads_and_writes_only_the_buckets_of_its_keys(spark, tmp_path):
    path = str(tmp_path / "t")
    first = keyed_store.upsert(rows(spark, [None, *range(200)], 1, "old"), path, "id", "seq", buckets=16)
    assert len(first.places) == 16 and set(first.places.values()) == {0}
    second = keyed_store.upsert(rows(spark, [7, 7], 2, "new"), path, "id", "seq")
    changed = [b for b, version in second.places.items() if version == 1]
    assert len(changed) == 1 and [f for f in os.listdir(f"{path}/data/v=1") if f.startswith("_bucket")] == [f"_bucket={changed[0]}"]
    # The other buckets' files are not needed to merge a change into this one.
    hidden = {b: f"{path}/data/v=0/_bucket={b}" for b in second.places if b != changed[0]}
    for b, folder in hidden.items():
        os.rename(folder, f"{folder}_hidden")
    keyed_store.upsert(rows(spark, [7], 1, "late"), path, "id", "seq")
    for b, folder in hidden.items():
        os.rename(f"{folder}_hidden", folder)
    assert content(spark, path) == {k: (2, "new") if k == 7 else (1, "old") for k in range(200)}


def test_new_keys_empty_updates_and_more_buckets(spark, tmp_path):
    path = str(tmp_path / "t")
    assert keyed_store.read(spark, path) is None
    keyed_store.upsert(rows(spark, [], 1, ""), path, "id", "seq", buckets=2)
    assert content(spark, path) == {}
    keyed_store.upsert(rows(spark, range(50), 1, "a"), path, "id", "seq")
    keyed_store.upsert(rows(spark, [], 1, ""), path, "id", "seq")
    grown = keyed_store.upsert(rows(spark, range(40, 60), 2, "b"), path, "id", "seq", bucket_bytes=300)
    assert grown.buckets > 2 and set(grown.places.values()) == {3}
    assert content(spark, path) == {k: (2, "b") if k >= 40 else (1, "a") for k in range(60)}


def test_a_write_without_its_manifest_changes_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")
    keyed_store.upsert(rows(spark, range(9), 1, "a"), path, "id", "seq")
    commit = keyed_store._commit
    monkeypatch.setattr(keyed_store, "_commit", lambda *args: None)
    keyed_store.upsert(rows(spark, range(9), 2, "lost"), path, "id", "seq")
    assert content(spark, path) == {k: (1, "a") for k in range(9)}
    monkeypatch.setattr(keyed_store, "_commit", commit)
    keyed_store.upsert(rows(spark, [3], 3, "b"), path, "id", "seq")
    assert content(spark, path) == {k: (3, "b") if k == 3 else (1, "a") for k in range(9)}


def change(spark, path, batch, key, second):
    values = [F.lit(None).cast("double" if f.wire_type == "double" else "string").alias(f.name) for f in PRODUCT.value_fields]
    made = spark.range(1).select(F.lit(key).alias("row_key"), F.timestamp_seconds(F.lit(second)).alias("timestamp"), F.lit(0).alias("partition"),
                                 F.lit(batch).alias("offset"), *values)
    made = made.withColumn("arrival", jobs.arrival("timestamp", "partition", "offset"))
    versioned.write_version(jobs._nested(made, PRODUCT), f"{path}_changes", batch)


def test_a_batch_committed_while_changes_are_merged_is_kept(spark, tmp_path, monkeypatch):
    path, own = str(tmp_path / "product"), {0, 1}
    change(spark, path, 0, "a", 10)
    upsert = keyed_store.upsert

    def slow(*args, **kwargs):
        done = upsert(*args, **kwargs)
        change(spark, path, 1, "b", 20)
        return done

    monkeypatch.setattr(keyed_store, "upsert", slow)
    jobs.fold_changes(spark, path, own)
    monkeypatch.setattr(keyed_store, "upsert", upsert)
    assert versioned.committed_versions(spark, f"{path}_changes") == [1] and own == {1}
    # Another run wrote this change: it is merged once, listed, and not removed.
    change(spark, path, 2, "c", 30)
    for _ in range(2):
        jobs.fold_changes(spark, path, own)
    assert versioned.committed_versions(spark, f"{path}_changes") == [2] and keyed_store.read_manifest(spark, path).folded == [1, 2]
    assert len(keyed_store.versions(spark, path)) == 2
    assert sorted(r.row_key for r in keyed_store.read(spark, path).collect()) == ["a", "b", "c"]
