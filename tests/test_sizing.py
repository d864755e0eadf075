import pytest
from pyspark.sql import functions as F

from shopflow.plans import sizing as z
from tests.compare import assert_same, assert_same_summary


def test_scale_product_feed_matches_sql(spark, sf_dir, duck):
    assert_same(z.scale_product_feed(spark, sf_dir), duck, z.SCALE_PRODUCT_FEED_SQL)


def test_oversample_matches_sql(spark, sf_dir, duck):
    assert_same_summary(z.oversample_to_bytes(spark, sf_dir), duck, z.OVERSAMPLE_TO_BYTES_SQL, ["copy"])


def test_grow_matches_sql(spark, sf_dir, duck):
    # The rows grow_to_target_size returns; its file writing is checked with a
    # small target in test_grown_files_hold_header_then_rows_in_order.
    assert_same_summary(z.grow_lines(z._source(spark, sf_dir)), duck, z.GROW_TO_TARGET_SIZE_SQL,
                        ["entity", "copy"])


def test_scale_rows_half_keeps_first_rows(spark, sf_dir, duck):
    got = z.scale_rows(spark.read.parquet(f"{sf_dir}/product_feed.parquet"), 0.5)
    sql = ("SELECT *, CAST(0 AS INTEGER) AS copy FROM product_feed ORDER BY seq "
           "LIMIT (SELECT count(*) // 2 FROM product_feed)")
    assert_same(got, duck, sql)


def test_sample_lines_is_exact_distinct_and_seeded(spark, sf_dir):
    lines = z._source(spark, sf_dir, "click_stream/")
    data = lines.filter("line_no <> 1")
    total = data.agg(F.sum("bytes")).first()[0]
    r = data.count()
    target = total // 3
    k = min(r, (r * target) // total)
    a = z.sample_lines(lines, target, seed=5)
    rows = a.collect()
    assert len(rows) == k
    assert len({(x.file_name, x.line_no) for x in rows}) == k
    b = z.sample_lines(lines, target, seed=5).collect()
    assert sorted(rows) == sorted(b)
    c = z.sample_lines(lines, target, seed=6).collect()
    assert sorted(rows) != sorted(c)


def test_the_cut_of_a_sample_is_found_in_steps(spark, sf_dir):
    lines = z._source(spark, sf_dir, "click_stream/")
    total = lines.filter("line_no <> 1").agg(F.sum("bytes")).first()[0]
    for part in (2, 3, 50):
        want = z.sample_lines(lines, total // part).collect()
        for ranked in (1, 20):
            assert sorted(z.sample_lines(lines, total // part, ranked_lines=ranked).collect()) == sorted(want)


def test_chunk_files_follow_the_stored_plan(spark, sf_dir, tmp_path):
    lines = z._source(spark, sf_dir, "product/")
    plan = z.write_chunks(lines, str(tmp_path / "c"), 5000)
    header = z.entity_headers(lines)["product"]
    text = {(r.entity, r.chunk, r.file_name, r.line_no): r.line for r in spark.read.parquet(str(tmp_path / "c/plan")).collect()}
    chunks = {}
    for r in sorted(plan.collect(), key=lambda r: (r.file_name, r.line_no)):
        chunks.setdefault(r.chunk, [header]).append(text[tuple(r)])
    for chunk, want in chunks.items():
        (file,) = (tmp_path / f"c/files/entity=product/chunk={chunk}").glob("part-*")
        assert file.read_bytes().decode().split("\n")[:-1] == want
    assert len(chunks) > 3


def test_chunks_respect_size_order_and_cover_every_line(spark, sf_dir):
    lines = z._source(spark, sf_dir)
    chunks = z.chunk_lines(lines).join(lines.select("file_name", "line_no", "bytes"), ["file_name", "line_no"])
    data = lines.filter("line_no <> 1")
    assert chunks.count() == data.count()
    assert chunks.select("file_name", "line_no").distinct().count() == data.count()
    heads = {r.entity: r.h for r in lines.filter("line_no = 1").groupBy("entity")
             .agg(F.min_by("bytes", "file_name").alias("h")).collect()}
    per = chunks.groupBy("entity", "chunk").agg(F.sum("bytes").alias("b"), F.count("*").alias("n")).collect()
    for r in per:
        assert r.n == 1 or heads[r.entity] + r.b <= z.CHUNK_BYTES
    for e in heads:
        ids = sorted({r.chunk for r in per if r.entity == e})
        assert ids == list(range(len(ids)))
        ordered = [r.chunk for r in chunks.filter(F.col("entity") == e).orderBy("file_name", "line_no").collect()]
        assert ordered == sorted(ordered)


@pytest.mark.parametrize("block_bytes", [64 * 1024 ** 2, 1])
def test_grown_files_hold_header_then_rows_in_order(spark, sf_dir, tmp_path, monkeypatch, block_bytes):
    import glob
    monkeypatch.setattr(z, "PART_BYTES", 1024 ** 2)
    lines = z._source(spark, sf_dir)
    target = 4 * 1024 * 1024
    out = str(tmp_path / "grown")
    z.write_grown(lines, out, target, block_bytes)
    heads = z.entity_headers(lines)
    rows = z.grow_lines(lines, target)
    for entity, header in heads.items():
        files = sorted(glob.glob(f"{out}/entity={entity}/part-*"))
        assert len(files) > 1
        text = ""
        for name in files:
            with open(name, encoding="utf-8", newline="") as fh:
                text += fh.read()
        got = text.split("\n")[:-1]
        want = [r.line for r in rows.filter(F.col("entity") == entity).orderBy("copy", "file_name", "line_no")
                .select("line").collect()]
        assert got[0] == header and got[1:] == want


def test_split_into_chunks_matches_serial_sql(spark, sf_dir, duck):
    assert_same(z.split_into_chunks(spark, sf_dir), duck, z.SPLIT_INTO_CHUNKS_SQL)


def test_ordered_parts_concatenate_to_one_file(spark, sf_dir, tmp_path):
    import glob
    from shopflow.sinks.text import write_ordered_with_header
    lines = z._source(spark, sf_dir, "product/").filter("line_no <> 1")
    out = str(tmp_path / "ordered")
    write_ordered_with_header(lines, "HEADER", out, partitions=5)
    text = ""
    for f in sorted(glob.glob(out + "/part-*")):
        with open(f, encoding="utf-8", newline="") as fh:
            text += fh.read()
    got = text.split("\n")[:-1]
    want = [r.line for r in lines.orderBy("file_name", "line_no").collect()]
    assert got[0] == "HEADER" and got[1:] == want
