"""What a user states to load a kind of entity: where its rows come from, how they map and where they are staged."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession

NAME_RULE = re.compile(r"[a-z][a-z0-9_]{0,62}")


@dataclass(frozen=True)
class EntitySource:
    """How source rows are read from a folder.

    ``everything(spark, folder)`` gives the rows of a backfill, ``changes(spark, folder, since, lookback_seconds)`` those of a
    sync; ``since`` is the saved watermark or None. ``order`` and ``change_order`` name the columns whose values order the
    rows and are unique. ``watermark(spark, folder)`` is the text saved once a run succeeds.
    """

    everything: Callable[[SparkSession, str], DataFrame]
    changes: Callable[[SparkSession, str, str | None, int], DataFrame]
    order: tuple[str, ...]
    change_order: tuple[str, ...]
    watermark: Callable[[SparkSession, str], str]


@dataclass(frozen=True)
class EntityMapping:
    """How a source row becomes an entity.

    ``error(rows)`` says why a row can't be mapped, or null. ``entity(rows)`` gives the columns ``subtype``, ``source``,
    ``source_ref``, ``canonical_name`` and ``context`` (JSON text). ``key`` is the column that names a failed row, ``payload``
    the columns kept of it, and ``partition_key(rows)`` the label of a row's slice.
    """

    error: Callable[[DataFrame], Column]
    entity: Callable[[DataFrame], list[Column]]
    key: str
    payload: tuple[str, ...]
    partition_key: Callable[[], Column]


@dataclass(frozen=True)
class EntityTarget:
    """The staging table of these entities, and how few rows a backfill may stage."""

    staging: str
    min_rows: int = 1


@dataclass(frozen=True)
class EntityPipeline:
    """A named source, mapping and target. One that lacks a part, or breaks the rule for names, is refused."""

    name: str
    source: EntitySource | None = None
    mapping: EntityMapping | None = None
    target: EntityTarget | None = None

    def __post_init__(self):
        if not isinstance(self.name, str) or not NAME_RULE.fullmatch(self.name):
            raise ValueError(f"pipeline name {self.name!r} does not match {NAME_RULE.pattern}")
        missing = [f.name for f in fields(self) if getattr(self, f.name) is None]
        if missing:
            raise ValueError(f"pipeline {self.name} lacks its {', '.join(missing)}")
