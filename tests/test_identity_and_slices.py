"""Similarity join against all pairs, clusters, name collisions and slice planners."""

import unicodedata

from pyspark.sql import functions as F

from entwine.functions.names import normal_name, trigram_set
from entwine.operators.similarity import connected_components, similar_pairs
from entwine.plans import extraction as X
from entwine.plans import identity as I


def trigrams(name):
    import regex

    words = regex.findall(r"[\p{L}\p{N}]+", name.lower())
    out = set()
    for w in words:
        p = "  " + w + " "
        out.update(p[i:i + 3] for i in range(len(p) - 2))
    return out


def test_trigram_column_matches_python(spark):
    # Made-up names for the test, with case, punctuation and a zero-width space.
    names = ["Account#0001", "ACCOUNT #0001", "acc​ount 1", "Ölberg-Straße 7", "", "..."]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r.name: set(r.t) for r in df.select("name", trigram_set(F.col("name")).alias("t")).collect()}
    for n in names:
        assert got[n] == trigrams(n), n


def test_similar_pairs_equal_all_pairs(spark):
    # Made-up names: near copies, an exact copy and unrelated names.
    names = ["Account#00000000000000007", "Account#00000000000000070", "ACCOUNT#00000000000000007",
             "Acc0unt#00000000000000007", "Account#00000000000000117", "Brava Imports", "Brava Import",
             "Zeta", "zeta!", "Account#00000000000000007"]
    rows = [(i, "x", n) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "id long, block string, name string").withColumn(
        "tokens", trigram_set(F.col("name")))
    for t, hot in ((0.5, 100_000), (0.8, 100_000), (1.0, 100_000), (0.5, 1), (0.8, 1)):
        got = {(r.left_id, r.right_id) for r in similar_pairs(df, df, t, hot_rows=hot).collect()}
        want = set()
        for i, a in enumerate(names):
            for j, b in enumerate(names):
                ta, tb = trigrams(a), trigrams(b)
                if ta and tb and len(ta & tb) / len(ta | tb) >= t:
                    want.add((i, j))
        assert got == want, t


def test_connected_components(spark):
    edges = spark.createDataFrame([("b", "a"), ("c", "b"), ("x", "y"), ("d", "c")], "a string, b string")
    labels = {r.node: r.label for r in connected_components(edges).collect()}
    assert labels == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x"}


def test_normal_name_laws():
    # Made-up names for the test.
    assert normal_name("  Account#7 ") == normal_name("ACCOUNT#7")
    assert normal_name("Acc​ount") == normal_name("account")
    assert normal_name("Ａccount") == normal_name("account")  # full-width letter
    assert normal_name("Аccount") != normal_name("account")  # Cyrillic A stays distinct
    assert unicodedata.normalize("NFKC", "ﬁ") == "fi"


def test_fuzzy_candidates_are_similar_and_distinct(spark, odd):
    rows = I.fuzzy_identity_candidates(spark, odd).collect()
    assert rows
    assert all(r.similarity >= 0.8 for r in rows)
    assert len({(r.staging_id, r.object_id) for r in rows}) == len(rows)


def test_name_collisions_on_odd(spark, odd):
    for r in I.normalized_name_collisions(spark, odd).collect():
        assert len(r.variants) >= 2
        assert len({normal_name(v) for v in r.variants}) == 1


def test_key_ranges_cover_every_row_once(spark, odd):
    slices = X.scan_by_key_ranges(spark, odd, n=6).collect()
    from entwine.tables import Tables

    total = Tables(spark, odd).cust_source.count()
    assert sum(s.rows for s in slices) == total
    bounds = sorted((s.slice_start, s.slice_end) for s in slices)
    for (a0, a1), (b0, b1) in zip(bounds, bounds[1:]):
        assert a1 == b0


def test_key_ranges_small_case(spark):
    from entwine.sources.slices import key_range_slices

    df = spark.createDataFrame([(k,) for k in range(1, 11)], "k long")
    got = sorted((r.slice_start, r.slice_end) for r in key_range_slices(df, "k", 4).collect())
    assert got == [(1, 4), (4, 7), (7, 10), (10, 11)]
    got6 = sorted((r.slice_start, r.slice_end) for r in key_range_slices(df, "k", 6).collect())
    assert got6 == [(1, 3), (3, 5), (5, 7), (7, 9), (9, 11)]


def test_future_since_gives_no_slices(spark, odd):
    assert X.scan_by_key_values(spark, odd, since="2099-01-01 00:00:00+00").count() == 0


def test_fuzzy_candidates_equal_all_pairs_on_odd(spark, odd):
    from entwine.tables import Tables

    t = Tables(spark, odd)
    pending = [r for r in t.stage_rows.collect()
               if r.promoted_at is None and r.canonical_name not in (None, "")]
    stored = t.entity_store.collect()
    grams = {}
    want = set()
    for p in pending:
        gp = grams.setdefault(p.canonical_name, trigrams(p.canonical_name))
        for e in stored:
            if e.subtype != p.subtype or e.canonical_name == p.canonical_name:
                continue
            ge = grams.setdefault(e.canonical_name, trigrams(e.canonical_name))
            if gp and ge and len(gp & ge) / len(gp | ge) >= 0.8:
                want.add((p.staging_id, e.object_id))
    got = {(r.staging_id, r.object_id) for r in I.fuzzy_identity_candidates(spark, odd).collect()}
    assert got == want


def test_few_unlike_records_meet_in_the_join(spark):
    from entwine.operators.similarity import _combinations

    # Made-up numbers of six digits: each two digits in a row are a token, twelve more tokens are the same for all.
    numbers = [(i, 0, [*(100 * at + i // 10 ** at % 100 for at in range(5)), 500 + i // 7 % 100, *range(600, 612)])
               for i in range(0, 1_000_000, 71)]
    records = spark.createDataFrame(numbers, "id long, block int, ranks array<bigint>")
    meetings = _combinations(records, 0.8).groupBy("tokens").count().agg(F.sum(F.col("count") * F.col("count"))).first()[0]
    on_single_tokens = 4 * len(numbers) * len(numbers) // 100
    assert meetings < on_single_tokens / 4


def test_clusters_equal_all_pairs(spark, tmp_path):
    # Made-up names: near copies in a chain, equal trigrams in other order or case, and unrelated names.
    names = ["Account#00000000000000007", "ACCOUNT 00000000000000007", "Account#00000000000000117", "Brava Imports", "Brava Import",
             "Zeta", "zeta!", "Omega", "...", "", None, *[f"Account#{i:017d}" for i in range(123400, 123480)]]
    spark.createDataFrame([(n,) for n in names], "c_name string").write.parquet(str(tmp_path / "cust_source.parquet"))
    cluster = {n: {n} for n in names if n and trigrams(n)}
    for a in list(cluster):
        for b in list(cluster):
            if len(trigrams(a) & trigrams(b)) / len(trigrams(a) | trigrams(b)) >= 0.8 and cluster[a] is not cluster[b]:
                cluster[a] |= cluster[b]
                for n in cluster[b]:
                    cluster[n] = cluster[a]
    got = {(r.c_name, r.cluster_id, r.cluster_size) for r in I.identity_clusters(spark, str(tmp_path)).collect()}
    assert got == {(n, min(c), len(c)) for n, c in cluster.items() if len(c) > 1}
