"""Mixing sources to target weights when documents may belong to several sources.

Documents are summed by membership pattern (the set of sources they belong
to). A minimum-cost flow routes the patterns' words to the sources' quotas;
each repetition of a pattern costs more than the one before, so words are
taken once wherever possible. Documents are then chosen in a seeded order.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Hashable, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Documents of a pattern are cut into buckets of about this many, 4096 buckets at most.
BUCKET_DOCUMENTS = 1000
MOST_BUCKETS = 4096


def capped_targets(sizes: Mapping[Hashable, float], weights: Mapping[Hashable, float],
                   share: float = 1.5, most: float = 2.0) -> dict[Hashable, float]:
    """Split ``share`` times all sizes by weight, none above ``most`` times its own size.

    What a capped source leaves over is shared again by weight among the others.
    """
    left, shared = share * sum(sizes.values()), dict(weights)
    targets = dict.fromkeys(sizes, 0.0)
    while shared:
        total = sum(shared.values())
        full = [s for s, w in shared.items() if left * w / total > most * sizes[s]]
        if not full:
            return targets | {s: left * w / total for s, w in shared.items()}
        for s in full:
            targets[s] = most * sizes[s]
            del shared[s]
        left -= sum(targets[s] for s in full)
    return targets


def route(sizes: Sequence[float], memberships: Sequence[Sequence[Hashable]],
          quotas: Mapping[Hashable, float], repeats: int = 2) -> list[dict[Hashable, float]]:
    """Cheapest flow of words from patterns to source quotas: words of each pattern by source.

    A pattern offers its size ``repeats`` times, each time at a higher price.
    Prices are met cheapest first; each step finds a shortest path that may
    send words of other patterns to other sources to make room.
    """
    flow: list[dict[Hashable, float]] = [dict.fromkeys(m, 0.0) for m in memberships]
    members: dict[Hashable, list[int]] = {}
    for p, sources in enumerate(memberships):
        for s in sources:
            members.setdefault(s, []).append(p)
    wanted = dict(quotas)
    for _ in range(repeats):
        offered = list(sizes)
        for start in range(len(offered)):
            while offered[start] > 1e-6:
                came: dict[tuple, tuple | None] = {("pattern", start): None}
                queue, end = deque(came), None
                while queue and end is None:
                    node = queue.popleft()
                    if node[0] == "pattern":
                        steps = [("source", s) for s in flow[node[1]]]
                    elif wanted.get(node[1], 0.0) > 1e-6:
                        end = node
                        break
                    else:
                        steps = [("pattern", p) for p in members[node[1]]
                                 if flow[p][node[1]] > 1e-6]
                    for step in steps:
                        if step not in came:
                            came[step] = node
                            queue.append(step)
                if end is None:
                    break
                path = [end]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                path.reverse()
                back = [flow[path[i + 1][1]][path[i][1]] for i in range(1, len(path) - 1, 2)]
                words = min(offered[start], wanted[end[1]], *back)
                for i in range(0, len(path) - 1, 2):
                    flow[path[i][1]][path[i + 1][1]] += words
                for i in range(1, len(path) - 1, 2):
                    flow[path[i + 1][1]][path[i][1]] -= words
                offered[start] -= words
                wanted[end[1]] -= words
    return flow


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Take documents in seeded order while they fit; one more if that comes closer."""
    rows = rows.sort_values(["order", "doc_id", "size"])
    left, chosen = float(rows["room"].iloc[0]), []
    for size in rows["size"]:
        chosen.append(size <= left)
        left -= size if chosen[-1] else 0
    rows["extra"] = pd.Series(chosen, rows.index).astype("int32")
    rest = rows[rows["extra"] == 0]
    if len(rest) and rest["size"].min() < 2 * left:
        rows.loc[rest["size"].idxmin(), "extra"] = 1
    return rows[["doc_id", "sources", "size", "copies", "extra"]]


def mix(sized: DataFrame, quotas: Mapping[str | None, float], repeats: int = 2,
        seed: int = 20240229) -> DataFrame:
    """Choose how often each document is taken so that sources meet their quotas.

    ``sized`` has ``doc_id``, ``sources`` (sorted array of source names, where
    null is a source too) and ``size``; it is read several times, so pass a
    written table. Returns these with ``copies``, 0 to ``repeats``. Each
    pattern's words come within about half of its smallest document of the
    flow. The same seed gives the same choice. Documents without words cost
    nothing and follow the others; an empty table gives an empty result.

    The driver sees one row per membership pattern. Documents are chosen by
    bucket of a seeded hash: whole buckets up to the quota, and document by
    document only in the one bucket where the quota ends.
    """
    patterns = sized.groupBy("sources").agg(
        F.sum("size").alias("words"), F.count("*").alias("documents")).collect()
    flows = route([float(r["words"]) for r in patterns], [r["sources"] for r in patterns],
                  quotas, repeats)
    plan = []
    for r, flow in zip(patterns, flows, strict=True):
        taken = min(sum(flow.values()), repeats * r["words"])
        copies = int((taken + 1e-3) // r["words"]) if r["words"] else 0
        buckets = min(MOST_BUCKETS, -(-r["documents"] // BUCKET_DOCUMENTS))
        plan.append((r["sources"], copies, float(max(0.0, taken - copies * r["words"])), buckets))
    spark = sized.sparkSession
    plans = spark.createDataFrame(
        plan, "pattern array<string>, copies int, part double, buckets int")
    order = F.xxhash64(F.lit(seed), "doc_id")
    dealt = (sized.join(F.broadcast(plans), F.col("sources").eqNullSafe(F.col("pattern")))
             .drop("pattern").withColumn("order", order)
             .withColumn("bucket", F.pmod("order", F.col("buckets")).cast("int")))
    up_to = Window.partitionBy("sources").orderBy("bucket")
    sums = (dealt.groupBy("sources", "bucket").agg(F.sum("size").alias("words"),
                                                   F.first("part").alias("part"))
            .withColumn("end", F.sum("words").over(up_to))
            .select(F.col("sources").alias("pattern"), F.col("bucket").alias("its_bucket"),
                    (F.col("part") - F.col("end") + F.col("words")).alias("room"), "words"))
    placed = dealt.join(sums, F.col("sources").eqNullSafe(F.col("pattern"))
                        & (F.col("bucket") == F.col("its_bucket")))
    ends_here = (F.col("room") > 0) & (F.col("room") < F.col("words"))
    whole = placed.filter(~ends_here).select(
        "doc_id", "sources", "size", "copies",
        (F.col("room") >= F.greatest("words", F.lit(1))).cast("int").alias("extra"))
    filled = (placed.filter(ends_here)
              .select("doc_id", "sources", "size", "copies", "room", "order")
              .groupBy("sources").applyInPandas(
                  _fill, "doc_id long, sources array<string>, size long, copies int, extra int"))
    return whole.unionByName(filled).select(
        "doc_id", "sources", "size", (F.col("copies") + F.col("extra")).alias("copies"))
