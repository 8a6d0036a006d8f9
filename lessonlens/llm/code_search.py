"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A 64-bit code is cut into four segments of 16 bits, each with an index. If two
codes differ in d bits, some segment differs in at most d / 4 of them. So codes
are looked up under growing changes of single segments until the k-th distance
found is one within which nothing can have been missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessonlens.llm.storage import cut_lineage

SEGMENTS, SEGMENT_BITS = 4, 16


def sign_code(vector: str = "embedding") -> Column:
    """A 64-bit code of a vector of up to 64 numbers: a bit for each positive one.

    Null for a null vector; a null or undefined number counts as not positive.
    """
    bits = F.aggregate(vector, F.lit(0).cast("long"), lambda code, x: F.shiftleft(code, 1)
                       .bitwiseOR(F.when((x > 0) & ~F.isnan(x), F.lit(1)).otherwise(F.lit(0))
                                  .cast("long")))
    return F.when(F.size(vector) > 64, F.raise_error(F.lit("codes hold 64 bits"))).otherwise(
        F.when(F.col(vector).isNotNull(), bits))


def _changes(radius: int) -> int:
    """Number of ways to change ``radius`` bits of a segment."""
    n = 1
    for i in range(radius):
        n = n * (SEGMENT_BITS - i) // (i + 1)
    return n


def _rounds() -> list[tuple[list[tuple[int, int]], int]]:
    """Lookups of each round, as (segment, radius), and the distance covered after it.

    After radius r in every segment, codes within 4 r + 3 bits are found; each
    further segment at r + 1 adds a bit. A round grows the lookups by about half.
    """
    steps = [(s, r) for r in range(SEGMENT_BITS + 1) for s in range(SEGMENTS)]
    out, done, cost, total = [], 0, 0, 1000
    for i, (_, radius) in enumerate(steps, 1):
        cost += _changes(radius)
        if cost >= total / 2 or i == len(steps):
            out.append((steps[done:i], i - 1))
            done, cost, total = i, 0, total + cost
    return out


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows nearest to each query in Hamming distance, ties by ``id``.

    Both tables have ``id`` and ``code`` (64-bit); rows without code are left
    out, and a query does not find itself. Returns ``query_id``, ``id``,
    ``distance`` and ``rank`` from 1; fewer than ``k`` if there are no more rows.
    Repeated rows of one id count as one.

    Equal codes are searched once, as queries and as rows, and only the k + 1
    smallest ids of a code can be results, so a very common code costs no more
    than a rare one.
    """
    known = rows.filter(F.col("code").isNotNull()).select("id", "code").distinct()
    by_id = Window.partitionBy("code").orderBy("id")
    index = cut_lineage(known.withColumn("n", F.row_number().over(by_id)).filter(F.col("n") <= k + 1)
                        .groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    segment_of = F.explode(F.array(*[
        F.struct(F.lit(s).alias("segment"),
                 F.shiftrightunsigned("code", s * SEGMENT_BITS).bitwiseAND(F.lit(0xFFFF))
                 .cast("int").alias("value")) for s in range(SEGMENTS)]))
    entries = index.select("code", "ids", segment_of.alias("at")).select("code", "ids", "at.*")
    masks = F.broadcast(rows.sparkSession.range(1 << SEGMENT_BITS).select(
        F.col("id").cast("int").alias("mask"), F.bit_count("id").cast("int").alias("radius")))
    asked = queries.filter(F.col("code").isNotNull()).select("id", "code").distinct()
    empty = F.array().cast("array<struct<distance:int,id:long>>")
    state = cut_lineage(asked.select(F.col("code").alias("query")).distinct()
                        .select("query", empty.alias("best"), F.lit(64).alias("limit")))
    settled = None
    for lookups, covered in _rounds():
        steps = F.explode(F.array(*[F.struct(F.lit(s).alias("segment"), F.lit(r).alias("radius"))
                                    for s, r in lookups]))
        own = F.lit(0)
        for s in range(SEGMENTS):
            own = F.when(F.col("segment") == s, F.shiftrightunsigned("query", s * SEGMENT_BITS)
                         .bitwiseAND(F.lit(0xFFFF)).cast("int")).otherwise(own)
        probes = (state.select("query", "limit", steps.alias("step"))
                  .select("query", "limit", "step.*").join(masks, "radius")
                  .select("query", "limit", "segment", own.bitwiseXOR(F.col("mask")).alias("value")))
        distance = F.bit_count(F.col("query").bitwiseXOR(F.col("code"))).cast("int")
        found = (probes.join(entries, ["segment", "value"]).filter(distance <= F.col("limit"))
                 .groupBy("query", "code").agg(F.first("ids").alias("ids"))
                 .withColumn("distance", distance))
        closest = Window.partitionBy("query").orderBy("distance", F.col("ids")[0])
        near = (found.withColumn("n", F.row_number().over(closest)).filter(F.col("n") <= k + 1)
                .groupBy("query").agg(F.flatten(F.collect_list(F.transform(
                    "ids", lambda i: F.struct(F.col("distance"), i.alias("id"))))).alias("new")))
        best = F.slice(F.array_sort(F.array_union("best", F.coalesce("new", empty))), 1, k + 1)
        state = cut_lineage(
            state.join(near, "query", "left").select("query", best.alias("best"))
            .withColumn("limit", F.coalesce(F.get("best", F.lit(k))["distance"], F.lit(64))))
        over = state.filter((F.col("limit") <= covered) | F.lit(covered >= 63))
        settled = over if settled is None else settled.unionByName(over)
        state = state.filter((F.col("limit") > covered) & F.lit(covered < 63))
        if state.isEmpty():
            break
    others = F.slice(F.filter("best", lambda x: x["id"] != F.col("id")), 1, k)
    return (asked.join(settled, F.col("code") == F.col("query"))
            .select(F.col("id").alias("query_id"), F.posexplode(others).alias("n", "near"))
            .select("query_id", "near.id", "near.distance", (F.col("n") + 1).alias("rank")))
