"""The declared customer context schema, and a check of one document against it."""

from __future__ import annotations

import re
from datetime import datetime
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entwine.functions import documents as D

# Declared leaves of the customer context: dimension -> leaf -> (type, rule), where rule is
# "required", "nullable" or "" (present values must not be null). Types: string, number,
# integer, datetime, or enum:<values separated by |>.
CUSTOMER_CONTEXT = {
    "attributes": {"custkey": ("string", ""), "phone": ("string", "nullable"),
                   "street_address": ("string", "nullable"), "comment": ("string", "nullable")},
    "measures": {"account_balance_usd": ("number", ""), "order_count": ("integer", ""),
                 "lifetime_spend_usd": ("number", "")},
    "actors": {"customer_name": ("string", "required")},
    "temporals": {"source_updated_at": ("datetime", "required"),
                  "last_order_at": ("datetime", "nullable")},
    "locations": {"nation_key": ("integer", ""), "nation": ("string", ""), "region": ("string", "")},
    "intents": {"market_segment": ("string", "nullable")},
    "processes": {"activity_state": ("enum:active|prospect", ""), "order_count": ("integer", "")},
}

_ISO = re.compile(r"(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2})?)(?:(?<=:\d{2}:\d{2})\.\d+)?(?:Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?)?", re.ASCII)


def is_real_time(text: str) -> bool:
    """Whether the text is an ISO-8601 date or date-time that exists."""
    found = _ISO.fullmatch(text)
    try:
        return bool(found and datetime.fromisoformat(f"{found[1]}T{found[2] or '00:00'}"))
    except ValueError:
        return False


def _type_ok(kind: str, value) -> bool:
    if kind == "string" or kind.startswith("enum:"):
        return isinstance(value, str)
    if kind == "number":
        return isinstance(value, (int, float, Decimal)) and not isinstance(value, bool)
    if kind == "integer":
        return (isinstance(value, int) and not isinstance(value, bool)) or \
            (isinstance(value, (float, Decimal)) and value == int(value))
    if kind == "datetime":
        return isinstance(value, str) and is_real_time(value)
    return False


def violations(document, schema: dict = CUSTOMER_CONTEXT) -> list[tuple[str, str]]:
    """Every (path, check) the document breaks: type, required, nullable, enum, undeclared."""
    if not isinstance(document, dict):
        return [("$", "type")]
    out: list[tuple[str, str]] = []
    for key in sorted(document):
        if key not in schema:
            out.append((key, "undeclared"))
    for dim, leaves in schema.items():
        if dim not in document:
            out.extend((f"{dim}.{leaf}", "required") for leaf, (_, rule) in leaves.items()
                       if rule == "required")
            continue
        section = document[dim]
        if not isinstance(section, dict):
            out.append((dim, "type"))
            continue
        for key in sorted(section):
            if key not in leaves:
                out.append((f"{dim}.{key}", "undeclared"))
        for leaf, (kind, rule) in leaves.items():
            path = f"{dim}.{leaf}"
            if leaf not in section or section[leaf] is None:
                if rule == "required":
                    out.append((path, "required"))
                elif leaf in section and rule != "nullable":
                    out.append((path, "nullable"))
                continue
            value = section[leaf]
            if not _type_ok(kind, value):
                out.append((path, "type"))
            elif kind.startswith("enum:") and value not in kind[5:].split("|"):
                out.append((path, "enum"))
    return out


_VIOLATION = T.ArrayType(T.StructType([T.StructField("path", T.StringType()),
                                       T.StructField("check", T.StringType())]))


@F.pandas_udf(_VIOLATION)
def context_violations(texts: pd.Series) -> pd.Series:
    def one(text):
        ok, doc = D.try_parse(text)
        if not ok or doc is D.MISSING:
            return [{"path": "$", "check": "type"}]
        return [{"path": D.escaped(p), "check": c} for p, c in violations(doc)]
    return texts.map(one)
