"""Audits a set of filters: what each removes, repeats or wrongly drops, in every order that they can be applied in."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entwine.session import stored

DUPLICATE = "E"
RECURSION_ROWS = "spark.sql.cteRecursionRowLimit"

# Every row is an order of some of the filters. Each level of the recursion applies one more, whose bit no earlier filter
# has set, to the part's cells: documents that fail the same filters.
STEPS_SQL = """
WITH RECURSIVE letters AS (SELECT explode(letters) AS l FROM {filters}),
steps AS (
    SELECT part, '' AS applied_order, 0 AS applied, 0 AS step, '' AS letter, 0L AS kept, 0L AS removed, 0L AS redundant,
           0L AS unique_fails, 0L AS good_lost, 0L AS toxic_lost
    FROM {cells}
    UNION ALL
    SELECT s.part, concat(s.applied_order, l.letter), s.applied | l.bit, s.step + 1, l.letter,
           aggregate(c.cells, 0L, (n, x) -> n + if(x.failed & (s.applied | l.bit) = 0, x.documents, 0L)),
           aggregate(c.cells, 0L, (n, x) -> n + if(x.failed & l.bit != 0 AND x.failed & s.applied = 0, x.documents, 0L)),
           aggregate(c.cells, 0L, (n, x) -> n + if(x.failed & l.bit != 0 AND x.failed & s.applied != 0, x.documents, 0L)),
           aggregate(c.cells, 0L, (n, x) -> n + if(x.failed = l.bit, x.documents, 0L)),
           aggregate(c.cells, 0L, (n, x) -> n + if(x.failed & l.bit != 0 AND x.failed & s.applied = 0, x.good, 0L)),
           aggregate(c.cells, 0L, (n, x) -> n + if(x.failed & l.bit != 0 AND x.failed & s.applied = 0, x.toxic, 0L))
    FROM steps s JOIN letters ON s.applied & l.bit = 0 JOIN {cells} c ON c.part = s.part
)
SELECT * FROM steps WHERE step > 0
"""


def text_filters() -> dict[str, Column]:
    """Whether a ``text`` is too short, repetitive, full of capitals or full of signs, by letter."""
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    capitals = F.octet_length(F.regexp_replace("text", "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 50,
        "C": capitals.cast("long") * 100 > F.char_length("text").cast("long") * 3,
        "D": F.col("text").rlike("[#$%&*|]"),
    }


def failure_cells(docs: DataFrame, labels: DataFrame, filters: dict[str, Column]) -> DataFrame:
    """For each ``part`` (language), its ``cells``: how many documents fail the same filters, how many of them good or toxic.

    Bit ``i`` of ``failed`` stands for filter ``i``, and the bit after the last for a text that a smaller id has too. Equal
    texts fail alike, so they are counted by their digest first; only the rows of a text's smallest id are then taken
    out of its copies. No group of copies is gathered or joined.
    """
    marks = labels.groupBy(F.col("doc_id").alias("marked")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    failed = reduce(Column.bitwiseOR, [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())])
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), failed.alias("failed"))
    kind = ["digest", "part", "failed", "good", "toxic"]
    rows = texts.join(marks, F.col("doc_id") == F.col("marked"), "left").na.fill(False, ["good", "toxic"]) \
        .groupBy("doc_id", *kind).agg(F.count(F.lit(1)).alias("rows"))
    copies = rows.groupBy(*kind).agg(F.sum("rows").alias("rows"), F.min("doc_id").alias("least"), F.min_by("rows", "doc_id").alias("of_least"),
                                     F.sum(F.when(F.col("doc_id").isNull(), F.col("rows")).otherwise(0)).alias("without_id"))
    first = F.col("least").eqNullSafe(F.min("least").over(Window.partitionBy("digest"))) & F.col("least").isNotNull()
    split = copies.select("*", (F.when(first, F.col("of_least")).otherwise(0) + F.col("without_id")).alias("originals"))
    repeat = 1 << len(filters)
    cells = split.select("part", "good", "toxic", F.inline(F.array(
        F.struct("failed", F.col("originals").alias("documents")),
        F.struct(F.col("failed").bitwiseOR(F.lit(repeat)).alias("failed"), (F.col("rows") - F.col("originals")).alias("documents")))))
    return cells.groupBy("part", "failed").agg(
        F.sum("documents").alias("documents"), F.sum(F.when(F.col("good"), F.col("documents")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("documents")).otherwise(0)).alias("toxic")) \
        .groupBy("part").agg(F.collect_list(F.struct("failed", "documents", "good", "toxic")).alias("cells"))


def order_steps(spark: SparkSession, cells: DataFrame, letters: list[str]) -> DataFrame:
    """Every order of some of the filters, and what its last filter does in each part."""
    filters = spark.range(1).select(F.array(*[F.struct(F.lit(x).alias("letter"), F.lit(1 << i).alias("bit")) for i, x in enumerate(letters)])
                                    .alias("letters"))
    before = spark.conf.get(RECURSION_ROWS, None)
    # Spark stops recursions at a number of rows; these are a fixed number for each part, and parts are not limited.
    spark.conf.set(RECURSION_ROWS, "-1")
    try:
        return stored(spark.sql(STEPS_SQL, cells=cells, filters=filters), "filter-steps")
    finally:
        if before is None:
            spark.conf.unset(RECURSION_ROWS)
        else:
            spark.conf.set(RECURSION_ROWS, before)


def audit_filters(docs: DataFrame, labels: DataFrame, filters: dict[str, Column] | None = None) -> DataFrame:
    """One row per part of the corpus, order of all filters and step: what the step's filter does after those before it.

    ``filters`` gives a failure condition on ``text`` for each letter, by default :func:`text_filters`; ``E``, a text that a
    smaller ``doc_id`` has too, always follows them. Columns: ``part`` (the ``lang``; null is an empty string),
    ``filter_order``, ``step`` (from 1), and in documents of the part ``kept`` (after this step), ``removed`` (by it),
    ``redundant`` (that fail its filter but were removed before), ``unique_fails`` (that fail no other filter), ``good_lost``
    and ``toxic_lost`` (removed here though labelled good, or rightly as toxic) and ``shapley``, what the filter removes
    summed over all orders.

    A null text is empty. Rows that repeat an id and text are counted each, and none of them repeats the other. A row
    without id is no copy and has no label. If labels repeat an id, one that says so is enough. An empty table gives no rows.
    """
    filters = text_filters() if filters is None else filters
    cells = stored(failure_cells(docs, labels, filters), "filter-cells")
    steps = order_steps(docs.sparkSession, cells, [*filters, DUPLICATE])
    whole = steps.where(F.col("step") == len(filters) + 1).select(F.col("part").alias("of_part"), F.col("applied_order").alias("filter_order"))
    begins = F.col("part").eqNullSafe(F.col("of_part")) & F.col("filter_order").startswith(F.col("applied_order"))
    everywhere = F.sum("removed").over(Window.partitionBy("part", "letter"))
    return steps.join(whole, begins).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", everywhere.alias("shapley"))
