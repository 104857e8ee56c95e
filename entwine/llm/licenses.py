"""Finds licence wordings in documents by how well each known wording helps to compress them."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entwine.llm.license_texts import LICENSE_TEXTS
from entwine.session import prepare

CUES = r"(?i)licen[sc]|copyright|public domain|redistribut|permission|free software"
LEVEL = 3
MOST_DIFFERENT = 0.2

# Words that tell one licence from another; a wording that differs in one of them is another licence.
_NAMING = re.compile(r"\d|^(?:mit|apache|gnu|general|lesser|affero|mozilla|mpl|bsd|isc|cc|by|sa|nc|nd|"
                     r"attribution|sharealike|noncommercial|noderivatives)$")
_WORDS = re.compile(r"[^\W_]+(?:\.\d+)*")
_CLOSING = re.compile(r"[.:;)\"']*")
_LICENSE_CUE = re.compile(CUES)


def _size(text: bytes, compressor: zstandard.ZstdCompressor) -> int:
    return len(compressor.compress(text))


@lru_cache(maxsize=1)
def _wordings() -> tuple[zstandard.ZstdCompressor, list[tuple[str, list[str], zstandard.ZstdCompressor]]]:
    """A plain compressor, and one for each known wording with that wording as its raw dictionary."""
    settings = {"level": LEVEL, "write_content_size": False, "write_checksum": False}
    primed = []
    for name, texts in LICENSE_TEXTS.items():
        for text in texts:
            wording = zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            primed.append((name, _WORDS.findall(text.lower()), zstandard.ZstdCompressor(dict_data=wording, **settings)))
    return zstandard.ZstdCompressor(**settings), primed


def _agrees(differences: list[str], wording: list[str]) -> bool:
    return len(differences) <= MOST_DIFFERENT * len(wording) and not any(_NAMING.search(w[1:]) for w in differences)


def closest_span(words: list[str], wording: list[str]) -> tuple[int, int, list[str]]:
    """``(first, last, differences)``: where in ``words`` the wording fits with the fewest words lacking (``-word``)
    or added (``+word``). What stands before and after the span does not count.
    """
    theirs, at = np.array(words, dtype=object), np.arange(len(words) + 1)
    # costs[i, j]: the fewest differences of the wording's first i words from a span that ends before word j.
    costs = np.zeros((len(wording) + 1, len(words) + 1), dtype=np.int16)
    for i, word in enumerate(wording, 1):
        row = costs[i - 1].astype(np.int64) + 1
        row[1:] = np.where(theirs == word, np.minimum(row[1:], costs[i - 1, :-1]), row[1:])
        costs[i] = np.minimum.accumulate(row - at) + at
    i, j = len(wording), int(costs[-1].argmin())
    last, differences = j, []
    while i:
        if j and words[j - 1] == wording[i - 1] and costs[i, j] == costs[i - 1, j - 1]:
            i, j = i - 1, j - 1
        elif costs[i, j] == costs[i - 1, j] + 1:
            i -= 1
            differences.append("-" + wording[i])
        else:
            j -= 1
            differences.append("+" + words[j])
    return j, last, differences[::-1]


@lru_cache(maxsize=1000)
def wordings_in(block: str) -> list[tuple[int, int, str, float, list[str]]]:
    """``(start, length, licence, size reduction, differences)`` of the wordings in a block that the exact comparison
    confirms. Where several fit, one without differences is taken, then the one that reduces the block's size most.
    """
    plain, primed = _wordings()
    places = list(_WORDS.finditer(block))
    words = [w.group().lower() for w in places]
    counts = Counter(words)
    possible = [(name, wording, own) for name, wording, own in primed
                if _agrees(["-" + w for w in (Counter(wording) - counts).elements()], wording)]
    if not possible:
        return []
    data = block.encode("utf-8", "replace")
    size = _size(data, plain)
    ranked = sorted(((1 - _size(data, own) / size, name, wording) for name, wording, own in possible), reverse=True)
    found, free = [], [(0, len(words))]
    for edits, (gain, name, wording) in [(edits, r) for edits in (False, True) for r in ranked]:
        unsearched, free = free, []
        while unsearched:
            begin, end = unsearched.pop()
            first, last, differences = closest_span(words[begin:end], wording)
            if first < last and (_agrees(differences, wording) if edits else not differences):
                start, stop = places[begin + first].start(), _CLOSING.match(block, places[begin + last - 1].end()).end()
                found.append((start, stop - start, name, gain, differences))
                unsearched += [(begin, begin + first), (begin + last, end)]
            else:
                free.append((begin, end))
    return sorted(found)


def candidate_blocks(text: str) -> Iterator[tuple[int, str]]:
    """``(start, block)``: each run of lines between blank ones that holds a licence cue."""
    lines: list[str] = []
    at = 0
    for line in [*text.split("\n"), ""]:
        if line.strip():
            lines.append(line)
        elif lines:
            block = "\n".join(lines)
            if _LICENSE_CUE.search(block):
                yield at, block
            at += len(block) + 1
            lines = []
        if not line.strip():
            at += len(line) + 1


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per licence wording found: ``doc_id``, ``start`` and ``length`` in characters, ``license``,
    ``reduction`` and ``differences``.

    Paragraphs that hold a licence cue are compressed with zstandard, once plainly and once with each known wording
    as raw dictionary. Wordings are tried in order of size reduction, exact fits first. One is found where a span of the
    paragraph agrees with it word for word, but for one word in five and never a name or version.

    Only ``doc_id`` and ``text`` are read, whole texts included. A null, empty or licence-free text gives no
    row; a wording found twice in a document gives two, and repeated documents are scanned each.
    """
    prepare(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for at, block in candidate_blocks(text.as_py()):
                    rows += [(doc_id, at + start, *rest) for start, *rest in wordings_in(block)]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("license", pa.string()),
                        ("reduction", pa.float64()), ("differences", pa.list_(pa.string()))])
    cued = docs.select(F.col("doc_id").cast("long"), "text").where(F.col("text").rlike(CUES))
    return cued.mapInArrow(scan, "doc_id long, start long, length long, license string, reduction double, differences array<string>")
