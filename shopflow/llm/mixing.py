"""Mix sources to target weights by entropy balancing.

Each source has a target number of words. Among all document rates that reach
the target, the ones closest to 1 in relative entropy grow or fall
exponentially with document size. One multiplier per source fixes them; Newton
steps on the convex dual find it, each a distributed sum over documents. The
rates are then rounded into whole copies so that every source stays on target.

Documents of one source and size share a rate, so after one pass over the texts
all sums run over a table of (source, size, number of documents).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.components import saved
from shopflow.operators.joins import join_small

WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 2
TOLERANCE = 1e-6
# Documents ranked in one group when copies are handed out.
RANKED = 50_000


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def share_out(sizes: Sequence[int], weights: Sequence[float], total: float, most: float = MAX_COPIES) -> list[float]:
    """Split ``total`` by weight; none gets over ``most`` times its size, what is above goes to the others."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        rest = total - sum(t for i, t in enumerate(targets) if i not in open_)
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if rest * weights[i] / weight >= most * sizes[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else rest * weights[i] / weight
        open_ = open_ - full if full else set()
    return targets


def _sources(sizes: DataFrame, weights: Sequence[float], share: float) -> DataFrame:
    """(no, source, source_size, target): sources in code point order, null last.

    One row per source reaches the driver.
    """
    rows = sorted(sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("s")).collect(),
                  key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    own = [weights[i % len(weights)] for i in range(len(rows))]
    targets = share_out([r["s"] for r in rows], own, share * sum(r["s"] for r in rows))
    return sizes.sparkSession.createDataFrame(
        [(i, r["source"], r["s"], t) for i, (r, t) in enumerate(zip(rows, targets))],
        "no int, source string, source_size long, target double")


def balance(sizes: DataFrame, targets: dict[int, tuple[float, float]], most: int = MAX_COPIES, steps: int = 60) -> dict[int, float]:
    """Multiplier per source: rates min(most, exp(multiplier * size / mean size)) meet the targets.

    ``sizes`` has (no, size, docs); ``targets`` gives (mean size, target) per source.
    A source whose target is all it can give gets an infinite multiplier.
    """
    found, low, high = {no: 0.0 if target > 0 else -math.inf for no, (_, target) in targets.items()}, {}, {}
    open_ = {no for no, (_, target) in targets.items() if target > 0}
    for _ in range(steps):
        now = sizes.sparkSession.createDataFrame([(no, found[no], float(targets[no][0])) for no in sorted(open_)],
                                                 "no int, multiplier double, mean double") if open_ else None
        if now is None:
            break
        x = F.col("size") / F.col("mean")
        rate = F.exp(F.least(F.col("multiplier") * x, F.lit(math.log(most))))
        free = F.col("multiplier") * x < math.log(most)
        words = F.col("size") * F.col("docs") * rate
        sums = sizes.join(F.broadcast(now), "no").groupBy("no").agg(
            F.sum(words).alias("words"), F.sum(F.when(free, words * x).otherwise(0.0)).alias("slope"),
            F.sum(F.col("size") * F.col("docs")).alias("all")).collect()
        for r in sums:
            no, target = r["no"], targets[r["no"]][1]
            gap = r["words"] - target
            if target >= most * r["all"]:
                found[no] = math.inf
                open_.discard(no)
            elif abs(gap) <= TOLERANCE * target:
                open_.discard(no)
            else:
                (high if gap > 0 else low)[no] = found[no]
                step = found[no] - gap / r["slope"] if r["slope"] > 0 else math.inf
                lo, hi = low.get(no), high.get(no)
                if lo is not None and hi is not None and not lo < step < hi:
                    step = (lo + hi) / 2
                elif not abs(step) < 4 * abs(found[no]) + 4:
                    step = found[no] * 2 + math.copysign(1, -gap)
                found[no] = step
    return found


def round_copies(groups: pd.DataFrame) -> pd.DataFrame:
    """Whole copies per size of one source, largest size first; what rounding leaves goes to the next size."""
    groups = groups.sort_values("size", ascending=False, ignore_index=True)
    copies, carry = [], 0.0
    for size, docs, rate in zip(groups["size"], groups["docs"], groups["rate"]):
        want = docs * rate * size + carry
        n = min(MAX_COPIES * docs, max(0, round(want / size)))
        carry = want - n * size
        copies.append(n)
    return groups.assign(copies=copies)[["no", "size", "docs", "copies"]]


def mix(docs: DataFrame, weights: Sequence[float], share: float, key: str = "doc_id", text: str = "text",
        source: str = "source") -> DataFrame:
    """(key, source, size, source_size, target, copies) for every row of ``docs``.

    All sources together get ``share`` times the corpus, split by ``weights`` in
    code point order of the source (null last, weights repeat). No document is
    copied more than ``MAX_COPIES`` times. A document without words is kept
    once. Which documents get an extra copy depends on a hash of the key, so
    reruns agree; of rows that repeat a key, any may be the one.
    """
    measured = saved(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")), "sizes")
    counted = saved(measured.groupBy("source", "size").agg(F.count("*").alias("docs")), "size_counts")
    sources = _sources(counted, weights, share).cache()
    same = F.col("m.source").eqNullSafe(F.col("s.source"))
    groups = counted.alias("m").join(F.broadcast(sources.alias("s")), same).where("size > 0").select("no", "size", "docs")
    means = groups.groupBy("no").agg((F.sum(F.col("size") * F.col("docs")) / F.sum("docs")).alias("mean"))
    targets = {r["no"]: (r["mean"], r["target"]) for r in means.join(sources, "no").collect()}
    found = balance(groups, targets)
    tilt = docs.sparkSession.createDataFrame([(no, m, float(targets[no][0])) for no, m in found.items()], "no int, multiplier double, mean double")
    rate = F.when(F.col("multiplier") == math.inf, F.lit(float(MAX_COPIES))).otherwise(
        F.exp(F.least(F.col("multiplier") * F.col("size") / F.col("mean"), F.lit(math.log(MAX_COPIES)))))
    rates = groups.join(F.broadcast(tilt), "no").select("no", "size", "docs", rate.alias("rate"))
    copies = saved(rates.groupBy("no").applyInPandas(round_copies, "no int, size long, docs long, copies long"), "copies")

    rows = measured.alias("m").join(F.broadcast(sources.alias("s")), same).select("m.*", "no", "source_size", "target")
    rows = join_small(rows, copies, ["no", "size"], "left")
    # Extra copies go to the rows with the smallest hashes; a large group is ranked in parts.
    parts = F.ceil(F.col("docs") / RANKED)
    part = F.pmod(F.xxhash64("key", F.lit(7)), parts)
    extra = F.col("copies") - F.col("docs") * F.floor(F.col("copies") / F.col("docs"))
    own = F.floor((part + 1) * extra / parts) - F.floor(part * extra / parts)
    rank = F.row_number().over(Window.partitionBy("no", "size", "part").orderBy(F.xxhash64("key"), "key"))
    rows = rows.withColumns({"part": part, "extra": own}).withColumn("rank", rank)
    taken = F.floor(F.col("copies") / F.col("docs")) + (F.col("rank") <= F.col("extra")).cast("int")
    return rows.select(F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target",
                       F.coalesce(taken, F.lit(1)).cast("int").alias("copies"))
