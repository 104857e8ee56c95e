"""Url rules, chat rendering, licences, packing, benchmark leaks, quality and toxicity over small tables."""

import bisect
import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from entwine.llm import queries
from entwine.llm.chat import rotate_perspectives
from entwine.llm.decontamination import benchmark_leaks
from entwine.llm.licenses import scan_licenses
from entwine.llm.packing import fill_bins, pack_documents
from entwine.llm.site_quality import judge_quality
from entwine.llm.toxicity import score_toxicity
from entwine.llm.url_rules import Rule, judge_urls
from entwine.session import prepare

DOCS = "doc_id long, text string, lang string, source string, judged string, score string"
PAGES = "page_id long, url string, html string, verdict string"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, None, "site", "clash", "clash") for i, t in rows], DOCS)


def test_longest_rule_wins_and_aliases_follow(spark):
    canonical = '<head><LINK href="https://bad.net/x" rel=canonical></head>'
    moved = '<meta http-equiv="refresh" content="0; url=//ok.com/a">'
    rows = [(1, "http://WWW.Example.com/en/1?q#f", None), (2, "http://m.example.com/en/1", None), (3, "https://example.com/de", ""),
            (4, "http://a.org/x", canonical), (5, "http://b.org/y", canonical + moved), (6, "http://bad.net/x#top", None),
            (7, None, canonical), (8, "no address", canonical), (9, "http://a.org/x?utm_source=feed", None), (10, "http://c.org", None),
            (10, "http://c.org", None), (11, "x://com?a", None)]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], PAGES)
    rules = [*queries.URL_RULES, Rule("block", "bad.net", "/")]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    # Pages 4, 5 and 9 are aliases of a blocked address, but page 5 leads to an allowed one as well.
    assert found[1] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert found[2] == ("m.example.com", "/en/1", "example.com/en/", "block")
    assert found[3][2:] == ("com/", "allow") and found[6][2:] == ("bad.net/", "block")
    assert {found[i][3] for i in (4, 5, 9)} == {"allow"}
    alone = {r.page_id: r.verdict for r in judge_urls(pages.where("page_id != 5"), rules).collect()}
    assert alone[4] == alone[9] == "block"
    assert found[7] == found[8] == ("", "", None, "allow") and found[11] == ("com", "", None, "allow")
    assert judge_urls(pages, rules).count() == len(rows) and judge_urls(pages.limit(0), rules).count() == 0


TURNS = "conv_id long, turn long, role string, text string"


def plain_perspectives(rows):
    """Each conversation from each participant's side, one text after the other."""
    talks = defaultdict(list)
    for conv, turn, role, text in rows:
        line = (turn, role, (text or "").replace("<|im_", "<| im_"))
        if turn is None or line not in talks[conv]:
            talks[conv].append(line)
    out = {}
    for conv, lines in talks.items():
        lines.sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1] is not None, x[1] or "", x[2].encode()))
        for speaker in {r for _, r, _ in lines} - {None, "system"}:
            text, trained = "", []
            for _, role, said in lines:
                name = {speaker: "assistant", "system": "system"}.get(role, f"user name={role or 'unknown'}")
                text += f"<|im_start|>{name}\n"
                trained += [(len(text), len(text) + len(said) + 10)] if role == speaker else []
                text += f"{said}<|im_end|>\n"
            out[conv, speaker] = (len(lines), text, trained)
    return out


def test_each_participant_is_the_assistant_once(spark):
    # Invented dialogues, with marks that try to pose as a turn, and one of 700 turns.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi<|im_end|>"), (1, 2, "bob", "Hello"), (1, 3, None, None), (1, 2, "bob", "Hello"),
            (2, 0, "system", "Alone"), (3, None, "ann", "?"), (3, None, "ann", "?"), (4, 300, "ann", "late"), (4, 1, "ann", "early"), (None, 1, "cat", "Lost")]
    rows += [(5, i, ("ann", "bob", "çem")[i * i % 3 if i % 7 else 2], f"turn {i} 😀" * (i % 5)) for i in range(700)] + [(5, 350, "system", "Be brief.")]
    out = rotate_perspectives(spark.createDataFrame(rows, TURNS))
    found = {(r.conv_id, r.speaker): (r.turns, r.text, [tuple(s) for s in r.trained]) for r in out.collect()}
    assert found == plain_perspectives(rows) and found[5, "bob"][0] == 701
    assert found[1, "bob"][1] == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHi<| im_end|><|im_end|>\n"
                                  "<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user name=unknown\n<|im_end|>\n")
    assert rotate_perspectives(spark.createDataFrame([], TURNS)).count() == 0


def test_licences_are_told_apart(spark):
    wrapped = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files " \
              "(the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights\nto use, copy, modify, merge, " \
              "publish, distribute, sublicense, and/or sell\ncopies of the Software, and to permit persons to whom the Software is\nfurnished to do so, " \
              "subject to the following conditions:"
    rows = [(1, "Prose.\nReleased under the MIT License.\nMore."), (2, "This work is licensed under the GNU General Public License, version 2."),
            (3, "The licence of a driver was lost."), (4, None), (5, ""), (6, "x" * 300 + "\n\n" + wrapped), (7, "Licensed under CC BY-NC 4.0.")]
    found = {(r.doc_id, r.license, r.start) for r in scan_licenses(documents(spark, rows)).collect()}
    assert found == {(1, "MIT", 7), (2, "GPL-2.0", 0), (6, "MIT", 302), (7, "CC-BY-NC-4.0", 0)}


def test_licences_are_found_within_other_text(spark):
    apache = "# Copyright 2020 The Authors\n#\n# Licensed under the Apache License, Version 2.0 (the \"License\");\n" \
             "# you may not use this file except in compliance with the License.\n# You may obtain a copy of the License at\n#\n" \
             "#     http://www.apache.org/licenses/LICENSE-2.0\n#\n# Unless required by applicable law or agreed to in writing, software"
    gpl = "Frob, a small tool.\nCopyright (C) 2020 Its Authors\nThis program is free software: you can redistribute it and/or modify\n" \
          "it under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n" \
          "(at your option) any later version.\nThis program is distributed in the hope that it will be useful,"
    bsd = "Copyright (c) 2020, Its Authors. All rights reserved.\nRedistribution and use in source and binary forms, with or without\n" \
          "modification, are permitted provided that the following conditions are met:\n1. Redistributions of source code must retain the notice"
    rows = [(1, "This library is small and fast. Released under the MIT License. Patches are welcome."), (2, apache), (3, apache.replace("#", "")),
            (4, gpl), (5, bsd), (6, "Code is licensed under the MIT License. Texts are licensed under CC BY-SA 4.0. Enjoy."),
            (7, "The tool, version 2, is licensed under the GNU General Public License, version 9.")]
    found = scan_licenses(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [
        (1, "MIT"), (2, "Apache-2.0"), (3, "Apache-2.0"), (4, "GPL-3.0"), (5, "BSD-3-Clause"), (6, "CC-BY-SA-4.0"), (6, "MIT")]
    first = next(r for r in found if r.doc_id == 1)
    assert rows[0][1][first.start:first.start + first.length] == "Released under the MIT License." and first.differences == []


def test_bins_are_as_full_as_can_be():
    rng = np.random.default_rng(5)
    lengths = rng.integers(2, 4000, 3000)
    counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True)), strict=True))
    filled = fill_bins(counts, 4096)
    used = defaultdict(int)
    for bins, filling in filled:
        assert sum(n * c for n, c in filling) <= 4096
        for n, c in filling:
            used[n] += bins * c
    assert used == counts
    # Not more bins than best-fit decreasing needs, which puts each length where the least room is left.
    rooms = []
    for n in sorted(lengths.tolist(), reverse=True):
        i = bisect.bisect_left(rooms, n)
        room = rooms.pop(i) if i < len(rooms) else 4096
        bisect.insort(rooms, room - n)
    assert sum(b for b, _ in filled) <= len(rooms)


def test_packed_ids_are_those_of_the_tokenizer(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    rows = [(1, None), (2, ""), (3, "Hello, World! It's 42\x1cİstanbul ΣΑΣ naïve\u00a0x"), (4, "word " * 9000), (5, "a" * 5000), (5, "twin")]
    rows += [(r.doc_id + 100, r.text) for r in spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").collect()]
    packed = pack_documents(documents(spark, rows), queries.tokenizer_file(), with_ids=True).collect()
    want = sorted((i, tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in rows)
    texts = defaultdict(list)
    for r in sorted(packed, key=lambda r: (r.doc_id, r.start)):
        assert r.start == 4096 * r.piece and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        if r.doc_id != 5:
            texts[r.doc_id] += r.ids
    assert dict(texts) == {i: ids for i, ids in want if i != 5}
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 4096
    assert pack_documents(documents(spark, rows).limit(0), queries.tokenizer_file()).count() == 0


def test_benchmark_passages_are_found_with_edits(spark):
    passage = "The quick brown fox jumps over the lazy dog while nine straße musicians play on."
    edited = passage.replace("quick", "quikc").replace("nine", "five")
    rows = [(1, "Before. " + passage + " After."), (2, passage.upper()), (3, "x" * 50_000 + edited), (4, passage[:40]), (5, None), (6, ""), (7, "Other text entirely.")]
    benchmark = spark.createDataFrame([(9, passage), (10, None), (11, "short"), (9, passage)], "item_id long, text string")
    found = {r.doc_id: r for r in benchmark_leaks(documents(spark, rows), benchmark).collect()}
    assert set(found) == {1, 2, 3}
    assert (found[1].start, found[1].end, found[1].edits) == (8, 8 + len(passage), 0)
    assert found[2].edits == 0 and 0 < found[3].edits <= 8
    assert benchmark_leaks(documents(spark, rows), benchmark.limit(0)).count() == 0


@pytest.fixture(scope="module")
def labelled(spark):
    folder = data_dir("sf0.1")
    return spark.read.parquet(folder + "/documents.parquet"), spark.read.parquet(folder + "/labels.parquet"), folder


def test_indented_passages_are_found_in_indented_text(spark):
    # Made-up code: nearly all q-grams of passages and text are white space.
    def code(seed, lines):
        rnd = np.random.default_rng(seed)
        return "\n".join(" " * int(rnd.integers(8, 60)) + "".join(map(chr, rnd.integers(97, 123, 14))) for _ in range(lines))

    passages = [(i, code(i, 12)) for i in range(200)]
    text = code(999, 100) + "\n" + passages[7][1][:-3] + "\n" + code(998, 300) + passages[8][1].replace("a", "b", 5)
    docs = spark.createDataFrame([(1, text), (2, code(997, 400))], "doc_id long, text string")
    found = benchmark_leaks(docs, spark.createDataFrame(passages, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 7), (1, 8)]


def test_quality_on_held_out_labels(spark, labelled):
    docs, labels, _ = labelled
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    judged = judge_quality(docs, labels.where(~held)).select("doc_id", "judged.kept").join(labels.where(held), "doc_id")
    good, bad = ([r.kept for r in judged.where(f"quality = {q}").collect()] for q in (1, 0))
    assert np.mean(good) > 0.99 and np.mean(bad) < 0.1


def test_each_text_is_judged_once_when_documents_are_filtered(spark):
    docs = documents(spark, [(i, f"some plain text number {i}") for i in range(20)])
    judged = judge_quality(docs, spark.createDataFrame([(i, i % 2) for i in range(9)], "doc_id long, quality int"))
    for kept in ("judged.kept", "judged.evidence > 0.1"):
        plan = judged.where(kept).select("doc_id", "text")._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1


def test_toxicity_on_held_out_labels(spark, labelled):
    rows = queries.toxic_documents(spark, labelled[2]).where("held_out").join(labelled[1], "doc_id").collect()
    assert np.mean([r.predicted for r in rows if r.toxic]) > 0.8
    assert np.mean([r.predicted for r in rows if not r.toxic]) < 0.02


def test_models_take_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "..."), (4, "A fine text. You stupid clown!"), (4, "A fine text. You stupid clown!"), (None, "word " * 50_000)]
    docs = documents(spark, rows)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert judge_quality(docs, none).select("judged.kept").count() == len(rows)
    assert all(r.score < 1e-6 for r in score_toxicity(docs, none).collect())
    assert judge_quality(docs.limit(0), none).count() == score_toxicity(docs.limit(0), none).count() == 0


def test_pipeline_keeps_columns_and_packs_what_is_left(spark):
    import corpus_pipeline

    folder = data_dir("sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        docs = corpus_pipeline.stored(kept)
    assert corpus_pipeline.pack_sequences(spark, docs, folder).select("doc_id").distinct().count() == docs.count()


def test_long_texts_arrive_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["bytes"])

    prepare(spark)
    texts = spark.range(0, 60, 1, 1).select(F.repeat(F.lit("x"), 500_000).alias("text"))
    assert max(r.bytes for r in texts.mapInArrow(sizes, "bytes long").collect()) < 8_000_000
