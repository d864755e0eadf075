"""Dataset sizing: grow, shrink, sample and split data by rows and bytes.

All jobs keep rows whole. Positions and running byte counts in file order
come from bucketed prefix sums (``operators.positions``), so no step puts the
whole table into one task. Copies of a row are made with a generator
(``explode``) rather than a join.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.joins import join_small
from shopflow.operators.positions import integer_buckets, line_buckets, prefix_sums
from shopflow.session import work_path
from shopflow.sinks.text import write_copies_with_header, write_lines_with_header, write_ordered_with_header
from shopflow.sources.csv_lines import entity_of, line_bytes, with_clean_line
from shopflow.sources.tables import read_table

GROW_TARGET_BYTES = 3 * 1024 ** 3
# Largest data that a task holds to copy it, and the size of written parts.
BLOCK_BYTES = 64 * 1024 ** 2
PART_BYTES = 256 * 1024 ** 2
OVERSAMPLE_TARGET_BYTES = 500 * 1024 ** 2
SAMPLE_TARGET_BYTES = 400 * 1024 ** 2
# Ranges (as bits) that each count of hashes tells apart, and lines that may be sorted at the end.
SAMPLE_BUCKET_BITS = 12
RANKED_LINES = 100_000
CHUNK_BYTES = 102_400


def _lookup(mapping: dict, key: Column, cast: str) -> Column:
    """Per-group constant from a small driver-side dict, without a join."""
    pairs = [x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))]
    return F.create_map(*pairs)[key].cast(cast)


def _copies(df: DataFrame, whole: Column) -> DataFrame:
    """Each row repeated ``whole`` times with copy = 0..whole-1."""
    spread = df.filter(whole > 0).withColumn("copy", F.explode(F.sequence(F.lit(0), whole - 1)))
    return spread.withColumn("copy", F.col("copy").cast("int"))


# --- scale a table by a factor -------------------------------------------------

def scale_rows(df: DataFrame, factor: float, order: str = "seq") -> DataFrame:
    """``floor(n * factor)`` rows: whole copies, then the first rows in ``order``.

    Rows equal in ``order`` must be copies. Copies of one order value are
    counted, not numbered, so a value repeated very often costs nothing
    extra: rows strictly before the boundary value are taken by a filter and
    the boundary value's share is generated from one representative row.
    """
    spark = df.sparkSession
    n = df.count()
    if n == 0:
        return df.withColumn("copy", F.lit(0)).limit(0)
    m = math.floor(n * factor)
    whole, rem = divmod(m, n)
    parts = []
    if whole > 0:
        parts.append(_copies(df, F.lit(whole)))
    if rem > 0:
        counts = df.groupBy(order).agg(F.count(F.lit(1)).alias("k"))
        pos = prefix_sums(counts, [], [order], integer_buckets(order), {"p": F.col("k")})
        edge = pos.filter((F.col("p") < rem) & (F.col("p") + F.col("k") >= rem)).first()
        parts.append(df.filter(F.col(order) < edge[order]).withColumn("copy", F.lit(whole)))
        rep = df.filter(F.col(order) == edge[order]).first()
        need = rem - edge["p"]
        lits = [F.lit(rep[c]).cast(df.schema[c].dataType).alias(c) for c in df.columns]
        parts.append(spark.range(need).select(*lits, F.lit(whole).alias("copy")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("copy", F.col("copy").cast("int"))


def scale_product_feed(spark: SparkSession, tables_dir: str, factor: float = 2.5) -> DataFrame:
    """The product feed grown by 2.5: two whole copies and the first half again."""
    return scale_rows(read_table(spark, tables_dir, "product_feed"), factor)


# --- raw source files by bytes ------------------------------------------------

def _source(spark: SparkSession, tables_dir: str, prefix: str | None = None) -> DataFrame:
    df = read_table(spark, tables_dir, "source_lines")
    if prefix:
        df = df.filter(F.col("file_name").startswith(prefix))
    return df.withColumns({"entity": entity_of(F.col("file_name")), "bytes": line_bytes(F.col("line"))})


def entity_headers(lines: DataFrame) -> dict[str, str]:
    """Header text per entity: line 1 of its first file (one row per entity)."""
    heads = (with_clean_line(lines.filter(F.col("line_no") == 1)).groupBy("entity")
             .agg(F.min_by("text", "file_name").alias("h")).collect())
    return {r["entity"]: r["h"] for r in heads}


def grow_plan(lines: DataFrame, target: int = GROW_TARGET_BYTES) -> dict[str, tuple[int, int]]:
    """Per entity ``(whole copies, leading rows)`` reaching ``target`` bytes overall."""
    stats = lines.groupBy("entity").agg(F.count_if(F.col("line_no") != 1).alias("n"),
                                        F.sum("bytes").alias("b")).collect()
    total = sum(r["b"] for r in stats)
    factor = target / total
    plan = {}
    for r in stats:
        n = r["n"]
        m = math.floor(n * factor)
        plan[r["entity"]] = divmod(m, n) if n else (0, 0)
    return plan


def grow_lines(lines: DataFrame, target: int = GROW_TARGET_BYTES) -> DataFrame:
    """Data lines of every entity copied by one common factor to ``target`` bytes."""
    plan = grow_plan(lines, target)
    data = lines.filter(F.col("line_no") != 1)
    whole = _lookup({e: w for e, (w, _) in plan.items()}, F.col("entity"), "int")
    rem = _lookup({e: r for e, (_, r) in plan.items()}, F.col("entity"), "bigint")
    copies = _copies(data, whole)
    lead = prefix_sums(data.filter(rem > 0), ["entity"], ["file_name", "line_no"], line_buckets(),
                       {"pos": F.lit(1)})
    lead = lead.filter(F.col("pos") < rem).drop("pos").withColumn("copy", whole)
    return copies.unionByName(lead).select("entity", "copy", "file_name", "line_no", "line")


def write_grown(lines: DataFrame, out: str, target: int = GROW_TARGET_BYTES, block_bytes: int = BLOCK_BYTES) -> None:
    """Write each entity's grown data as one CSV text with a single header, in ordered part files.

    Data copied so often that one copy is at most ``block_bytes`` is copied
    inside the writing tasks. Larger data is copied first and then sorted.
    Either way several tasks write an entity, and entities are written concurrently.
    """
    plan = grow_plan(lines, target)
    heads = entity_headers(lines)
    grown = grow_lines(lines, target)

    def one(entity: str) -> None:
        whole, rem = plan[entity]
        path = f"{out}/entity={entity}"
        if whole * block_bytes >= target:
            block = lines.filter((F.col("entity") == entity) & (F.col("line_no") != 1))
            write_copies_with_header(block, heads[entity], path, whole, rem, min(whole, math.ceil(target / PART_BYTES)))
        else:
            write_ordered_with_header(grown.filter(F.col("entity") == entity), heads[entity], path, order=["copy", "file_name", "line_no"])

    with ThreadPoolExecutor(max_workers=max(1, len(plan))) as pool:
        list(pool.map(one, sorted(plan)))


def grow_to_target_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All source entities grown together to 3 GiB; one CSV text per entity, in ordered part files."""
    lines = _source(spark, tables_dir)
    write_grown(lines, work_path(spark, "grown"))
    return grow_lines(lines)


def oversample_lines(lines: DataFrame, target: int = OVERSAMPLE_TARGET_BYTES) -> DataFrame:
    """Whole copies plus the longest prefix of whole lines within ``target`` bytes.

    Never shrinks: data at or above the target comes out once.
    """
    head = lines.filter(F.col("line_no") == 1).orderBy("file_name").select("bytes").first()
    h = head["bytes"] if head else 0
    data = lines.filter(F.col("line_no") != 1)
    d = data.agg(F.sum("bytes")).first()[0] or 0
    if d == 0:
        return data.select(F.lit(0).alias("copy"), "file_name", "line_no", "line").limit(0)
    if h + d >= target:
        return data.select(F.lit(0).alias("copy"), "file_name", "line_no", "line")
    copies = (target - h) // d
    room = target - h - copies * d
    whole = _copies(data, F.lit(copies))
    upto = prefix_sums(data, [], ["file_name", "line_no"], line_buckets(), {"upto": F.col("bytes")},
                       inclusive=True)
    lead = upto.filter(F.col("upto") <= room).withColumn("copy", F.lit(copies).cast("int"))
    return whole.unionByName(lead.drop("upto")).select("copy", "file_name", "line_no", "line")


def oversample_to_bytes(spark: SparkSession, tables_dir: str, files: int = 1) -> DataFrame:
    """Product source data grown to 500 MiB of whole lines, written with one header.

    The data is written in order as ``files`` parts, one by default, whatever
    its size; more parts are written in parallel.
    """
    lines = _source(spark, tables_dir, "product/")
    out = oversample_lines(lines)
    head = lines.filter(F.col("line_no") == 1).orderBy("file_name").select("line").first()
    if head:
        write_ordered_with_header(out, head["line"].rstrip("\r"), work_path(spark, "oversampled"), files,
                                  order=["copy", "file_name", "line_no"])
    return out


def sample_lines(lines: DataFrame, target: int = SAMPLE_TARGET_BYTES, seed: int = 1, ranked_lines: int = RANKED_LINES) -> DataFrame:
    """A seeded sample without replacement of about ``target`` bytes of data lines.

    k = min(r, floor(r * target / bytes)) lines: those first in the order of a
    seeded hash. Counts per hash range find the range that holds the last of
    them; it is counted in finer ranges until at most ``ranked_lines`` lines are
    left to sort. The same seed always picks the same lines.
    """
    data = lines.filter(F.col("line_no") != 1)
    stats = data.agg(F.count(F.lit(1)).alias("r"), F.sum("bytes").alias("b")).first()
    r, b = stats["r"], stats["b"] or 0
    if r == 0:
        return data.select("file_name", "line_no", "line")
    k = min(r, math.floor(r * target / b))
    if k == r:
        return data.select("file_name", "line_no", "line")
    # Hashes sort like their leading bits, so the cut is narrowed down bit group by bit group.
    hashed = data.withColumn("_h", F.xxhash64(F.lit(seed), "file_name", "line_no"))
    leading = lambda bits: F.shiftright("_h", 64 - bits)
    bits, cut, size, left = 0, 0, r, k
    while size > ranked_lines and bits < 60:
        inside = hashed.filter(leading(bits) == cut) if bits else hashed
        bits += SAMPLE_BUCKET_BITS
        for cut, size in sorted((r["b"], r["n"]) for r in inside.groupBy(leading(bits).alias("b")).agg(F.count("*").alias("n")).collect()):
            if size > left:
                break
            left -= size
    columns = ["file_name", "line_no", "line"]
    last = hashed.filter(leading(bits) == cut) if bits else hashed
    last = last.orderBy("_h", "file_name", "line_no").limit(left).select(*columns)
    return hashed.filter(leading(bits) < cut).select(*columns).unionByName(last) if bits else last


def sample_to_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click source data shrunk to about 400 MiB; a smaller table comes back whole."""
    return sample_lines(_source(spark, tables_dir, "click_stream/"))


def chunk_lines(lines: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Assign each entity's data lines, in order, to consecutive chunks.

    A chunk is the header plus whole lines within ``chunk_bytes``; a line of
    over half the room sits alone, so one long line never makes other chunks
    small. With P = chunk_bytes - header and M the
    longest line that fits, lines are grouped by floor(start / (P - M + 1)) of
    their running byte offset, which bounds every group by P; long lines
    split the groups. Chunk numbers are the dense rank of the groups.
    """
    heads = (lines.filter(F.col("line_no") == 1).groupBy("entity")
             .agg(F.min_by("bytes", "file_name").alias("h")).collect())
    room = {r["entity"]: chunk_bytes - r["h"] for r in heads}
    data = lines.filter(F.col("line_no") != 1)
    p = _lookup(room, F.col("entity"), "bigint")
    data = data.withColumn("_big", (2 * F.col("bytes") > p).cast("int"))
    fit = data.filter(F.col("_big") == 0).groupBy("entity").agg(F.max("bytes").alias("m")).collect()
    grain = {e: room[e] for e in room}
    grain.update({r["entity"]: max(1, room[r["entity"]] - r["m"] + 1) for r in fit})
    g = _lookup(grain, F.col("entity"), "bigint")
    pos = prefix_sums(data, ["entity"], ["file_name", "line_no"], line_buckets(),
                      {"_start": F.col("bytes"), "_nb_before": F.col("_big")})
    keyed = pos.withColumns({"_b": F.floor(F.col("_start") / g), "_kind": 1 - F.col("_big"),
                             "_nb": F.col("_nb_before") + F.col("_big")})
    keys = keyed.groupBy("entity", "_b", "_nb", "_kind").agg(F.lit(1).alias("_one"))
    ranked = prefix_sums(keys, ["entity"], ["_b", "_nb", "_kind"], [F.floor(F.col("_b") / 65536)],
                         {"chunk": F.col("_one")})
    chunked = join_small(keyed, ranked.select("entity", "_b", "_nb", "_kind", "chunk"),
                         ["entity", "_b", "_nb", "_kind"])
    return chunked.select("entity", F.col("chunk").cast("int").alias("chunk"), "file_name", "line_no", "line")


def write_chunks(lines: DataFrame, out: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write every chunk of ``chunk_lines`` as one file with its entity's header under ``{out}/files``.

    The chunk of every line is worked out once and stored under ``{out}/plan``;
    the files and the returned (entity, chunk, file_name, line_no) come from there.
    """
    spark = lines.sparkSession
    chunk_lines(lines, chunk_bytes).write.parquet(f"{out}/plan")
    plan = spark.read.parquet(f"{out}/plan")
    write_lines_with_header(plan, entity_headers(lines), f"{out}/files", ["entity", "chunk"], ["file_name", "line_no"])
    return plan.select("entity", "chunk", "file_name", "line_no")


def split_into_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source entity split into files of at most 102,400 bytes with the header."""
    lines = _source(spark, tables_dir)
    return write_chunks(lines, work_path(spark, "chunks"))


# --- DuckDB text of the same jobs ---------------------------------------------

SCALE_PRODUCT_FEED_SQL = (
    "WITH c AS (SELECT count(*) AS n, CAST(floor(count(*) * 2.5) AS BIGINT) AS m FROM product_feed), "
    "r AS (SELECT *, row_number() OVER (ORDER BY seq) - 1 AS pos FROM product_feed) "
    "SELECT r.* EXCLUDE (pos), CAST(unnest(range(c.m // c.n)) AS INTEGER) AS copy FROM r, c "
    "UNION ALL SELECT r.* EXCLUDE (pos), CAST(c.m // c.n AS INTEGER) AS copy FROM r, c WHERE pos < c.m % c.n")
_LINES = ("(SELECT *, split_part(file_name, '/', 1) AS entity, octet_length(encode(line)) + 1 AS bytes "
          "FROM source_lines)")
GROW_TO_TARGET_SIZE_SQL = (
    f"WITH s AS {_LINES}, t AS (SELECT {float(GROW_TARGET_BYTES)} / sum(bytes) AS f FROM s), "
    f"e AS (SELECT entity, CAST(count_if(line_no <> 1) AS BIGINT) AS n FROM s GROUP BY entity), "
    f"p AS (SELECT entity, n, CAST(floor(n * f) AS BIGINT) AS m FROM e, t), "
    f"d AS (SELECT s.*, row_number() OVER (PARTITION BY s.entity ORDER BY file_name, line_no) - 1 AS pos "
    f"FROM s WHERE line_no <> 1) "
    f"SELECT d.entity, CAST(unnest(range(p.m // p.n)) AS INTEGER) AS copy, file_name, line_no, line "
    f"FROM d JOIN p USING (entity) UNION ALL "
    f"SELECT d.entity, CAST(p.m // p.n AS INTEGER), file_name, line_no, line FROM d JOIN p USING (entity) "
    f"WHERE pos < p.m % p.n")
OVERSAMPLE_TO_BYTES_SQL = (
    f"WITH s AS (SELECT * FROM {_LINES} WHERE starts_with(file_name, 'product/')), "
    f"h AS (SELECT arg_min(bytes, file_name) AS h FROM s WHERE line_no = 1), "
    f"dd AS (SELECT sum(bytes) AS d FROM s WHERE line_no <> 1), "
    f"k AS (SELECT h, d, CAST(CASE WHEN h + d >= {OVERSAMPLE_TARGET_BYTES} THEN 1 "
    f"ELSE ({OVERSAMPLE_TARGET_BYTES} - h) // d END AS BIGINT) AS c, h + d >= {OVERSAMPLE_TARGET_BYTES} AS big FROM h, dd), "
    f"x AS (SELECT s.*, sum(bytes) OVER (ORDER BY file_name, line_no) AS upto FROM s WHERE line_no <> 1) "
    f"SELECT CAST(unnest(range(k.c)) AS INTEGER) AS copy, file_name, line_no, line FROM x, k UNION ALL "
    f"SELECT CAST(k.c AS INTEGER) AS copy, file_name, line_no, line FROM x, k "
    f"WHERE NOT k.big AND upto <= {OVERSAMPLE_TARGET_BYTES} - k.h - k.c * k.d")
SPLIT_INTO_CHUNKS_SQL = (
    f"WITH s AS {_LINES}, "
    f"h AS (SELECT entity, arg_min(bytes, file_name) AS h FROM s WHERE line_no = 1 GROUP BY entity), "
    f"d AS (SELECT s.*, {CHUNK_BYTES} - h.h AS p, CASE WHEN 2 * bytes > {CHUNK_BYTES} - h.h THEN 1 ELSE 0 END AS big "
    f"FROM s JOIN h USING (entity) WHERE line_no <> 1), "
    f"m AS (SELECT entity, max(CASE WHEN big = 0 THEN bytes END) AS m, any_value(p) AS p FROM d GROUP BY entity), "
    f"g AS (SELECT entity, CASE WHEN m IS NULL THEN p ELSE greatest(1, p - m + 1) END AS g FROM m), "
    f"w AS (SELECT d.*, coalesce(sum(bytes) OVER (PARTITION BY entity ORDER BY file_name, line_no "
    f"ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start, sum(big) OVER (PARTITION BY entity "
    f"ORDER BY file_name, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nb FROM d), "
    f"k AS (SELECT w.*, floor(start / g.g) AS b, 1 - big AS kind FROM w JOIN g USING (entity)) "
    f"SELECT entity, CAST(dense_rank() OVER (PARTITION BY entity ORDER BY b, nb, kind) - 1 AS INTEGER) AS chunk, "
    f"file_name, line_no FROM k")
