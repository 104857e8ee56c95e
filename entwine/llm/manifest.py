"""A Merkle manifest of a corpus: one root digest, and for each document the proof that it belongs under it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entwine.operators.ordered import places_in_order
from entwine.session import stored

RUN = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Levels of a tree that are built and attached at once: a bucket covers 3**6 = 729 neighbouring nodes.
BUCKET_LEVELS = 6
BUCKET = RUN ** BUCKET_LEVELS


def digest(text: Column) -> Column:
    """SHA-256 as lowercase hexadecimal text."""
    return F.sha2(text, 256)


def leaf_digest(values: dict[str, Column]) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and its text, or ``-`` for null."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-"))
             for v in values.values()]
    return digest(F.concat(*parts))


def _levels(digests: Column, height: Column) -> Column:
    """The digests of a bucket's nodes, level by level upwards, from those of its lowest level."""
    def above(below: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.ceil(F.size(below) / RUN).cast("int") - 1),
                           lambda i: digest(F.array_join(F.slice(below, i * RUN + 1, RUN), "")))

    climb = F.when(height > 0, F.sequence(F.lit(1), height)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(climb, F.array(digests), lambda levels, _: F.concat(levels, F.array(above(F.element_at(levels, -1)))))


def _siblings(levels: Column, place: Column, height: Column) -> Column:
    """For each level, the siblings before and after the node that covers a place: its parent's interval less its own."""
    def beside(level: Column) -> Column:
        node = F.floor(place / F.pow(F.lit(RUN), level)).cast("int")
        nodes, own = F.element_at(levels, level + 1), F.pmod(node, F.lit(RUN))
        return F.struct(F.array_join(F.slice(nodes, node - own + 1, own), "").alias("before"),
                        F.array_join(F.slice(nodes, node + 2, RUN - 1 - own), "").alias("after"))

    climb = F.when(height > 0, F.sequence(F.lit(0), height - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(climb, beside)


def _buckets(nodes: DataFrame) -> DataFrame:
    """Neighbouring nodes of each tree, a row for each bucket of at most ``BUCKET``.

    ``low`` and ``high`` are the interval of places that a bucket covers, ``members`` its nodes in order, ``levels`` the
    digests from theirs upwards. ``height`` counts the levels above the members: all that fit while the tree has more
    buckets, else as many as lead to a single node.
    """
    low = (F.floor(F.col("place") / BUCKET) * BUCKET).alias("low")
    grouped = nodes.groupBy("tree", low).agg(F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("members"))
    whole = nodes.groupBy(F.col("tree").alias("of_tree")).agg(F.count(F.lit(1)).alias("nodes"))
    height = reduce(Column.__add__, [(F.col("nodes") > RUN ** level).cast("int") for level in range(BUCKET_LEVELS)])
    return grouped.join(whole, F.col("tree").eqNullSafe(F.col("of_tree"))).select(
        "tree", "low", (F.col("low") + F.size("members")).alias("high"), "members", height.alias("height"),
        (F.col("nodes") <= BUCKET).alias("top")).withColumn("levels", _levels(F.col("members.digest"), F.col("height")))


def grow_trees(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """``(bands, roots)``: the nodes of a tree for each value of ``tree``, and its ``root``.

    Leaves have ``tree``, ``place`` (from 0 in each tree), ``digest`` and ``row``, a struct to carry along. A band holds the
    buckets of a few levels, the lowest band first; the tops of its buckets are the nodes of the next.
    """
    bands, roots, nodes = [], [], leaves.select("tree", "place", "digest", "row")
    while not bands or not nodes.isEmpty():
        bands.append(stored(_buckets(nodes), "merkle-nodes"))
        tops = bands[-1].select("tree", (F.col("low") / BUCKET).cast("long").alias("place"),
                                F.col("levels")[F.col("height")][0].alias("digest"), F.struct(F.lit(0)).alias("row"), "top")
        nodes = tops.where(~F.col("top"))
        roots.append(tops.where("top").select("tree", F.col("digest").alias("root")))
    return bands, reduce(DataFrame.unionByName, roots)


def attach_paths(bands: list[DataFrame], trees: DataFrame) -> DataFrame:
    """Every leaf with its siblings on the way up: ``tree``, ``digest``, ``row``, ``path`` and what ``trees`` says ``about`` its tree.

    ``path`` holds, for each level from the leaf's, the digests ``before`` and ``after`` the node that covers it, and ends
    with the ``path`` that ``trees`` gives for the tree itself. Bands are joined downwards: each bucket takes over the path
    of the node whose interval contains it.
    """
    above = trees.select(F.col("tree").alias("in_tree"), F.lit(None).cast("long").alias("node"), "path", "about")
    for band in reversed(bands):
        node = F.when(~F.col("top"), (F.col("low") / BUCKET).cast("long"))
        within = F.col("tree").eqNullSafe(F.col("in_tree")) & node.eqNullSafe(F.col("node"))
        members = F.transform("members", lambda m: F.struct(m["place"].alias("place"), m["digest"].alias("digest"), m["row"].alias("row"), F.concat(
            _siblings(F.col("levels"), (m["place"] - F.col("low")).cast("int"), F.col("height")), F.col("path")).alias("path")))
        found = band.join(above, within).select("tree", "about", F.inline(members))
        above = trees.select(F.col("tree").alias("in_tree"), F.lit(None).cast("long").alias("node"), "path", "about").unionByName(
            found.select(F.col("tree").alias("in_tree"), F.col("place").alias("node"), "path", "about"))
    return found


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to beside the siblings of its path."""
    return F.aggregate(path, leaf, lambda own, level: digest(F.concat(level["before"], own, level["after"])))


def corpus_manifest(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """One row per document: where it stands under the corpus's root digest, and whether its text as ``received`` still does.

    Columns: ``doc_id``, ``leaf`` (the digest of the row as it is in ``docs``), ``subroot`` (of its source), ``root`` (of the
    corpus), ``path`` (the siblings ``before`` and ``after`` on each level up), ``proof_sha256`` (of all those siblings),
    ``folded_root`` (what the row with the received text leads to beside them) and ``verified`` (that this is the root).

    Documents of a source stand in order of ``doc_id``; every three neighbours make a node, the last one perhaps of fewer,
    until one is left. The sources' nodes, in order of the source, lead to the root alike. Null values have a mark of their
    own, so they differ from empty texts. A null source is a source, the first. A null id comes first in its source.
    Rows that repeat an id are leaves each, in order of their digests. A source of one document is that leaf. An
    empty table gives no rows. Only the columns of ``FIELDS`` are read.
    """
    values = {name: F.col(name) for name in FIELDS}
    now = leaf_digest({**values, "text": values["text"] if received is None else received})
    rows = docs.select(F.col("source").alias("tree"), "doc_id", leaf_digest(values).alias("digest"), now.alias("now"))
    leaves = places_in_order(rows, ["doc_id", "digest", "now"], "place", ["tree"])
    bands, subroots = grow_trees(leaves.withColumn("row", F.struct("doc_id", "now")))

    sources = places_in_order(subroots, ["tree"], "place").select(
        F.lit(0).alias("tree"), "place", F.col("root").alias("digest"), F.struct(F.col("tree").alias("source")).alias("row"))
    upper, root = grow_trees(sources)
    none = F.array().cast("array<struct<before:string,after:string>>")
    trees = attach_paths(upper, root.select("tree", none.alias("path"), F.struct("root").alias("about"))).select(
        F.col("row.source").alias("tree"), "path", F.struct(F.col("digest").alias("subroot"), "about.root").alias("about"))

    siblings = F.array_join(F.transform("path", lambda level: F.concat(level["before"], level["after"])), "")
    return attach_paths(bands, stored(trees, "merkle-sources")).select(
        "row.doc_id", F.col("digest").alias("leaf"), "about.subroot", "about.root", "path", digest(siblings).alias("proof_sha256"),
        fold(F.col("row.now"), F.col("path")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
