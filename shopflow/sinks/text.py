"""Text files made of a header line followed by ordered data lines."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_lines_with_header(rows: DataFrame, headers: Mapping[str, str], out: str,
                            group_cols: Sequence[str], order_cols: Sequence[str],
                            line_col: str = "line") -> None:
    """Write one text file per group: the group's header, then its lines in order.

    ``headers`` maps the first group column's value to its header line. Each
    group is sent to one task (hash partitioning on the group), so its file
    holds exactly one header; groups are bounded by the caller.
    """
    spark = rows.sparkSession
    group = list(group_cols)
    keyed = rows.select(*group, F.lit(1).alias("_h"), *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)],
                        F.col(line_col).alias("line"))
    if len(group) == 1:
        # One file per header key: the groups are the header keys themselves.
        heads = spark.createDataFrame([(k,) for k in headers], [group[0]]).select(
            F.col(group[0]).cast(keyed.schema[group[0]].dataType).alias(group[0]))
    else:
        heads = keyed.select(*group).distinct()
    header_map = F.create_map(*[x for k, v in headers.items() for x in (F.lit(k), F.lit(v))])
    head_rows = heads.select(*group, F.lit(0).alias("_h"),
                             *[F.lit(None).cast(keyed.schema[f"_o{i}"].dataType).alias(f"_o{i}")
                               for i in range(len(order_cols))],
                             header_map[F.col(group[0])].alias("line"))
    both = keyed.unionByName(head_rows)
    ordered = (both.repartition(*group)
               .sortWithinPartitions(*group, "_h", *[f"_o{i}" for i in range(len(order_cols))]))
    ordered.select(*group, "line").write.mode("errorifexists").partitionBy(*group).text(out)


def _copies_generator(header: str | None, copies: int, lead_rows: int | None, lead_bytes: int | None):
    """A function of Arrow batches that emits a header if there is one, ``copies`` of all lines, then a lead.

    The lead is the first ``lead_rows`` lines or, if that is None, the longest
    run of first lines within ``lead_bytes`` by their column ``bytes``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = [b.select(["line"] if lead_rows is not None else ["line", "bytes"]) for b in batches]
        lines = [b.select(["line"]) for b in block]
        if header is not None:
            yield pa.RecordBatch.from_pydict({"line": [header]})
        for _ in range(copies):
            yield from lines
        if not block:
            return
        take = lead_rows
        if take is None:
            ends = pc.cumulative_sum(pa.Table.from_batches(block).column("bytes"))
            take = pc.sum(pc.less_equal(ends, lead_bytes)).as_py() or 0
        yield from pa.Table.from_batches(lines).slice(0, take).to_batches()

    return run


def write_copies_with_header(block: DataFrame, header: str, out: str, copies: int, lead_rows: int, parts: int) -> None:
    """Write a header, ``copies`` whole copies of ``block`` and its first ``lead_rows`` lines as ``parts`` files.

    Joined in name order the files are one text. ``block`` holds ``file_name``,
    ``line_no`` and ``line``. Each part is written by its own task, which gets
    the block in order, holds it in memory and emits its share of the copies, so
    copies are never shuffled or sorted. The caller bounds the block.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        own = copies * (part + 1) // parts - copies * part // parts
        yield from _copies_generator(header if part == 0 else None, own, lead_rows if part == parts - 1 else 0, None)(batches)

    spread = block.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "file_name", "line_no", "line")
    ordered = spread.repartitionById(parts, "part").sortWithinPartitions("file_name", "line_no")
    ordered.mapInArrow(run, "line string").write.mode("errorifexists").text(out)


def write_ordered_with_header(lines: DataFrame, header: str, out: str, partitions: int | None = None,
                              order: Sequence[str] = ("file_name", "line_no")) -> None:
    """Write ordered lines of any size as part files whose concatenation is one file.

    Lines are range-partitioned by ``order``, so part files in name order hold
    consecutive runs; the header sorts before every line and opens the first
    part only. Parts are written in parallel, and sorting spills to disk.
    """
    spark = lines.sparkSession
    keys = [f"_k{i}" for i in range(len(order))]
    body = lines.select(F.lit(1).alias("_body"), *[F.col(c).alias(k) for c, k in zip(order, keys)], "line")
    head = spark.range(1).select(F.lit(0).alias("_body"), *[F.lit(None).cast(body.schema[k].dataType).alias(k) for k in keys],
                                 F.lit(header).alias("line"))
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = body.unionByName(head).repartitionByRange(n, "_body", *keys).sortWithinPartitions("_body", *keys)
    ordered.select("line").write.mode("errorifexists").text(out)
