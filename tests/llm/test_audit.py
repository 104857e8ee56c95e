"""The manifest, the filter audit and token counts, each against a plain version."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict
from itertools import permutations

import pytest
from conftest import data_dir
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from entwine.llm import manifest
from entwine.llm.filter_audit import audit_filters
from entwine.llm.manifest import corpus_manifest
from entwine.llm.token_counts import count_tokens, read_vocabulary
from entwine.tables import read_table

DOCS = "doc_id long, text string, lang string, source string, n_chars long, tree string, place int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """The root of a list of digests, and each one's siblings as ``(before, after)`` of each level."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, own in enumerate(owners):
            run = i - i % 3
            for leaf in own:
                paths[leaf].append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + 3])))
        nodes = [sha("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
        owners = [sum(owners[i:i + 3], []) for i in range(0, len(owners), 3)]
    return nodes[0], paths


def plain_manifest(rows):
    sources = defaultdict(list)
    for doc_id, text, lang, source, n_chars in rows:
        sources[source].append((doc_id, plain_leaf(doc_id, source, lang, n_chars, text), text, lang, n_chars))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([r[1] for r in sorted(sources[s], key=lambda r: (r[0] is not None, r[0], r[1]))]) for s in names}
    root, upper = plain_tree([trees[s][0] for s in names])
    for s, higher in zip(names, upper, strict=True):
        ordered = sorted(sources[s], key=lambda r: (r[0] is not None, r[0], r[1]))
        for (doc_id, leaf, text, lang, n_chars), path in zip(ordered, trees[s][1], strict=True):
            changed = text and zlib.crc32(str(doc_id).encode()) % 2 == 0
            now = plain_leaf(doc_id, s, lang, n_chars, text.replace("\n", "") if changed else text)
            for before, after in path + higher:
                now = sha(before + now + after)
            proof = sha("".join(before + after for before, after in path + higher))
            yield doc_id, leaf, trees[s][0], root, proof, now, now == root


@pytest.mark.parametrize("levels", [2, 6])
def test_manifest_follows_the_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BUCKET_LEVELS", levels)
    monkeypatch.setattr(manifest, "BUCKET", 3 ** levels)
    sizes = {"a": 1, "b": 2, "ä": 3, "": 4, None: 9, "hot": 61, "z": 28}
    rows = [(i * 7 % 101 + 1000 * n, f"line {i}\nnext" if i % 3 else "one line", "en" if i % 2 else None, s, i if i % 5 else None)
            for n, (s, size) in enumerate(sizes.items()) for i in range(size)]
    rows += [(5, None, None, "z", None), (6, "", "", "z", 0), (6, "", "", "z", 0), (6, "other", "", "z", 0), (9, "x" * 100_000, "de", "hot", 7)]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], DOCS)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    out = corpus_manifest(docs, changed).drop("path")
    assert sorted(map(tuple, out.collect())) == sorted(plain_manifest(rows))


def test_manifest_of_one_document_or_none(spark):
    docs = spark.createDataFrame([(1, "one\ntwo", None, "a", 7, "clash", 1)], DOCS)
    assert corpus_manifest(docs.limit(0)).count() == 0
    alone = corpus_manifest(docs).first()
    assert alone.leaf == alone.subroot == alone.root == alone.folded_root and alone.path == [] and alone.verified


def plain_audit(rows, labels):
    """What :func:`audit_filters` returns for its own filters, by applying each order to each document."""
    by_text = defaultdict(list)
    for doc_id, text, _ in rows:
        by_text[text or ""].append(doc_id)
    fails = []
    for doc_id, text, lang in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        failed = {x for x, bad in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": doc_id is not None and any(i is not None and i < doc_id for i in by_text[text])}.items() if bad}
        fails.append((lang or "", failed, (doc_id, 1, "q") in labels, (doc_id, 1, "t") in labels))
    out, shapley = {}, defaultdict(int)
    for part in {f[0] for f in fails}:
        for order in map("".join, permutations("ABCDE")):
            left = [f for f in fails if f[0] == part]
            gone = []
            for step, x in enumerate(order, 1):
                hit = [f for f in left if x in f[1]]
                left = [f for f in left if x not in f[1]]
                out[part, order, step] = (len(left), len(hit), sum(x in f[1] for f in gone), sum(f[1] == {x} for f in fails if f[0] == part),
                                          sum(f[2] for f in hit), sum(f[3] for f in hit))
                gone += hit
                shapley[part, x] += len(hit)
    return {(*key, *found, shapley[key[0], key[1][key[2] - 1]]) for key, found in out.items()}


def test_filter_audit_follows_every_order(spark):
    rnd = random.Random(3)
    long = [" ".join(rnd.choice(["ab", "Cd", "ef\t", "gh\x0b", "é#", "ij", "k\u00a0l"]) + str(rnd.randrange(rnd.choice([5, 999]))) for _ in range(n))
            for n in (199, 200, 201, 300, 250)]
    texts = [*long, long[1], "", None, " \n", "UP & down", "up and down", "words " * 200]
    rows = [(i, rnd.choice(texts), rnd.choice(["en", "de", "", None])) for i in range(120)]
    rows += [(3, "again", "en"), (3, "again", "de"), (3, "again", "en"), (4, "again", "en"), (None, "again", "en"), (None, "", None)]
    labels = {(i, 1, kind) for i in range(130) for kind in "qt" if rnd.random() < 0.4}
    docs = spark.createDataFrame([(*r, "clash", 0) for r in rows], "doc_id long, text string, lang string, part string, failed int")
    marks = spark.createDataFrame([(i, int((i, 1, "q") in labels), int((i, 1, "t") in labels)) for i in range(130)] + [(3, None, 0), (None, 1, 1)],
                                  "doc_id long, quality int, toxic int")
    found = list(map(tuple, audit_filters(docs, marks).collect()))
    assert len(found) == 3 * 600 and set(found) == plain_audit(rows, labels)


def test_filter_audit_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_token_counts_equal_the_tokenizers(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    rnd = random.Random(5)
    pieces = ["a", "s", "t", "re", "'", "'s", "'ll", " ", "  ", "\n", "\t", "\u00a0", "12", "!", "ß", "漢", "😀", "the", " The", "aaaa", "\r\n", "²", "\u0301",
              "<|endoftext|>", "<|endof", "text|>"]
    texts = ["".join(rnd.choice(pieces) for _ in range(rnd.randrange(40))) for _ in range(3000)] + ["", None, "a" * 5000, "word " * 50_000]
    texts += [r.text for r in read_table(spark, data_dir("sf0.001"), "documents").collect()]
    docs = spark.createDataFrame([(i // 2, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    counts = [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    expected = sorted((i // 2, len((t or "").encode()), n, n > 1024) for i, (t, n) in enumerate(zip(texts, counts, strict=True)))
    assert sorted(map(tuple, count_tokens(docs, file).collect())) == expected
    assert count_tokens(docs.limit(0), file).count() == 0
    with pytest.raises(ValueError, match="byte-level"), open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as other:
        read_vocabulary(other.read())
