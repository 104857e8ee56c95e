"""Exact set-similarity joins on trigram sets, and connected components of the result.

Candidates come from prefix filtering with several shared tokens (Wang et al., 2012): order every
record's tokens by global frequency, rarest first. Two sets with Jaccard similarity of at least
``t`` share at least ``ceil(t * |A|)`` tokens, so their first ``k`` common tokens are among the first
``|A| - ceil(t * |A|) + k`` of each. Records are joined on the combinations of ``k`` tokens of that
prefix. One token alone is shared by a fixed part of all records, so pairs on it grow with the square
of the table; few records share the same four. Joined pairs outside the length bound
``t * |A| <= |B| <= |A| / t`` are dropped, and so are those failing the positional bound of PPJoin
(Xiao et al., 2008). A true pair passes at its first common tokens, so the filters lose nothing.
Every surviving pair is verified exactly, where it meets; nothing is capped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entwine.session import discard, materialize

EPS = 1e-9
HOT_TOKEN_ROWS = 100_000


def _least_common(size: Column, threshold: float) -> Column:
    """The fewest tokens that a set of this size has in common with a similar one of at most this size."""
    return F.ceil(size * F.lit(threshold) - F.lit(EPS)).cast("int")


def _joined_on(size: Column, threshold: float) -> Column:
    """How many tokens a pair is joined on, by the size of its larger set: as many as give at most 100 combinations."""
    spare = size - _least_common(size, threshold)
    most = F.when(spare <= 4, 4).when(spare <= 6, 3).when(spare <= 12, 2).otherwise(1)
    return F.least(most, _least_common(size, threshold))


def _combinations(records: DataFrame, threshold: float, common_from: int = 0) -> DataFrame:
    """records(id, block, ranks) -> a row per combination of prefix tokens that the record is joined on.

    With ``common_from`` only combinations of tokens of at least that rank are made.
    """
    n = F.size("ranks")
    partners = F.sequence(n, F.floor(n / F.lit(threshold) + F.lit(EPS)).cast("int"))
    sized = records.select("id", "block", "ranks", F.explode(F.array_distinct(
        F.transform(partners, lambda size: _joined_on(size, threshold)))).alias("k"))
    prefix = F.slice("ranks", 1, n - _least_common(n, threshold) + F.col("k"))
    if common_from:
        prefix = F.filter(prefix, lambda rank: rank >= common_from)
    sized = sized.withColumn("rest", prefix).withColumn("picked", F.array().cast("array<bigint>"))

    def picked(k: int) -> DataFrame:
        rows = sized.where(F.col("k") == k)
        for _ in range(k):
            rows = rows.select("id", "block", "ranks", "k", "picked", "rest", F.posexplode("rest").alias("at", "rank")).select(
                "id", "block", "ranks", "k", F.array_append("picked", F.col("rank")).alias("picked"),
                F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"))
        return rows

    rows = reduce(DataFrame.unionAll, [picked(k) for k in (1, 2, 3, 4)])
    return rows.select("id", "block", "ranks", "k", _joined_on(n, threshold).alias("own_k"), F.xxhash64("block", "picked").alias("tokens"),
                       F.array_position("ranks", F.element_at("picked", -1)).alias("pos"))


def similar_pairs(left: DataFrame, right: DataFrame, threshold: float,
                  hot_rows: int = HOT_TOKEN_ROWS, once: bool = False) -> DataFrame:
    """Pairs (left_id, right_id) in the same block with Jaccard(tokens) >= threshold.

    ``once`` leaves out pairs whose left id is not the smaller one, for a table compared with itself.

    Both inputs have columns id, block and tokens (a distinct array); ids are unique and empty sets never match.
    The records that share a combination of tokens meet in as many tasks as their number asks for, each with at
    most about ``hot_rows`` records of either side, whichever side the combination is common on.
    """
    same = left is right
    sides = [materialize(side.select("id", "block", "tokens").where(F.size("tokens") > 0))
             for side in ([left] if same else [left, right])]
    each = reduce(DataFrame.unionAll, [side.select(F.explode("tokens").alias("token")) for side in sides])
    ranks = materialize(each.groupBy("token").agg(F.count(F.lit(1)).alias("df")).orderBy("df", "token")
                        .withColumn("rank", F.monotonically_increasing_id()))

    def ranked(side: DataFrame) -> DataFrame:
        tokens = side.select("id", "block", F.explode("tokens").alias("token")).join(ranks, "token")
        return materialize(tokens.groupBy("id", "block").agg(F.array_sort(F.collect_list("rank")).alias("ranks")))

    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    records = [ranked(side).repartition(tasks) for side in sides]
    discard(*sides)
    lp, rp = (_combinations(side, threshold) for side in (records[0], records[-1]))
    # A group of m x n rows becomes a grid of cells of at most hot_rows from either side: each left row is in one
    # line of cells, each right row in one column. Only combinations of tokens that are all common can be so large.
    common_from = ranks.where(F.col("df") > hot_rows).agg(F.min("rank")).first()[0]
    if common_from is not None:
        def cells(side: DataFrame, name: str) -> DataFrame:
            return _combinations(side, threshold, common_from).groupBy("tokens").agg(
                F.ceil(F.count(F.lit(1)) / hot_rows).cast("int").alias(name))

        grid = materialize(cells(records[0], "rows").join(cells(records[-1], "columns"), "tokens")
                           .where("rows > 1 OR columns > 1"))
    key = ["tokens", "block", "k"]
    if common_from is not None and not grid.isEmpty():
        key += ["row", "column"]

        def dealt(side: DataFrame, own: str, cell: str, other: str, line: str) -> DataFrame:
            met = side.join(grid, "tokens", "left").fillna(1, ["rows", "columns"])
            return met.withColumn(cell, F.pmod(F.xxhash64("id"), F.col(own)).cast("int")) \
                .withColumn(line, F.explode(F.sequence(F.lit(0), F.col(other) - 1))).drop("rows", "columns")

        lp, rp = dealt(lp, "rows", "row", "columns", "column"), dealt(rp, "columns", "column", "rows", "row")
    lp = lp.withColumnsRenamed({"id": "left_id", "ranks": "lt", "pos": "lpos", "own_k": "lk"})
    rp = rp.withColumnsRenamed({"id": "right_id", "ranks": "rt", "pos": "rpos", "own_k": "rk"})
    ln, rn = F.size("lt"), F.size("rt")
    needed = F.ceil(F.lit(threshold / (1 + threshold)) * (ln + rn) - F.lit(EPS))
    bound = F.col("k") + F.least(ln - F.col("lpos"), rn - F.col("rpos"))
    wanted = F.col("left_id") < F.col("right_id") if once else F.lit(True)
    common = F.array_intersect("lt", "rt")
    # The combinations are many times the records that they are made of, so the work is dealt out by rows, not by
    # size. A pair meets at each combination that it shares; it counts at that of its first common tokens.
    lp, rp = (side.repartition(tasks, *key) for side in (lp, rp))
    return (lp.join(rp.hint("merge"), key)
            .where(wanted & (rn >= ln * threshold - EPS) & (rn <= ln / threshold + EPS) & (bound >= needed)
                   & (F.col("k") == F.when(ln >= rn, F.col("lk")).otherwise(F.col("rk"))))
            .where((F.size(common) >= needed) & (F.xxhash64("block", F.slice(common, 1, F.col("k"))) == F.col("tokens")))
            .select("left_id", "right_id", (F.size(common) / (ln + rn - F.size(common))).alias("similarity")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of an undirected graph with the smallest node of its component.

    ``edges`` has columns a and b of one ordered type. Each round spreads the smallest label one hop along
    the edges and then jumps pointers (a node takes its label's label), so labels travel
    exponentially far per round instead of one hop. Labels only ever decrease and always name a
    node of the same component, so the fixed point is the component minimum. The label table is
    stored between rounds to cut lineage, and removed after the next; the loop stops when a round
    changes no label.
    """
    edges = materialize(edges.select("a", "b"))
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = materialize(both.where(F.col("a") != F.col("b")).distinct())
    discard(edges)
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("nb"))
                         .select("node", F.least("node", "nb").alias("label")))
    while True:
        spread = (both.join(labels.withColumnRenamed("node", "a"), "a")
                  .groupBy(F.col("b").alias("node")).agg(F.min("label").alias("incoming")))
        hop = (labels.join(spread, "node", "left")
               .select("node", F.col("label").alias("old"),
                       F.least("label", F.coalesce("incoming", "label")).alias("label")))
        jumped = materialize(
            hop.alias("h").join(hop.alias("p"), F.col("h.label") == F.col("p.node"), "left")
            .select(F.col("h.node").alias("node"), F.col("h.old").alias("old"),
                    F.least(F.col("h.label"), F.coalesce(F.col("p.label"), F.col("h.label")))
                    .alias("label")))
        discard(labels)
        labels = jumped.select("node", "label")
        if jumped.where(F.col("label") != F.col("old")).limit(1).count() == 0:
            discard(both)
            return labels
