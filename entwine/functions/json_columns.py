"""Column functions over JSON text, backed by the strict helpers in ``documents``.

Spark's own JSON readers are lenient in ways that matter here (trailing text is accepted, duplicate
keys are refused, JSON ``null`` and SQL NULL collapse), so whole-document kind checks, merges and
diffs run as Arrow-batched pandas UDFs over whole columns. Field reads stay native
(``get_json_object``, ``from_json``).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entwine.functions import documents as D


@F.pandas_udf(T.StringType())
def json_kind(texts: pd.Series) -> pd.Series:
    """object, array, string, number, boolean or null; SQL NULL for NULL or invalid text."""
    return texts.map(lambda t: None if t is None else D.kind(t))


@F.pandas_udf(T.StringType())
def strict_json(texts: pd.Series) -> pd.Series:
    """The same document without repeated keys, of which the last counts; NULL for NULL or invalid text."""
    return texts.map(lambda t: D.dumps(D.try_parse(t)[1]) if D.try_parse(t)[0] else None)


def _doc(text):
    ok, value = D.try_parse(text)
    return value if ok else D.MISSING


@F.pandas_udf(T.StringType())
def merge_json(stored: pd.Series, incoming: pd.Series) -> pd.Series:
    """Deep merge of two JSON columns, incoming wins; NULL only when both are NULL or invalid."""
    out = [D.dumps(D.merge(_doc(a), _doc(b))) for a, b in zip(stored, incoming)]
    return pd.Series(out, dtype=object)


@F.pandas_udf(T.ArrayType(T.StringType()))
def diff_json(stored: pd.Series, incoming: pd.Series) -> pd.Series:
    """Dot paths where two JSON columns differ, in visiting order; ``$`` for the whole document."""
    out = [[D.escaped(p) for p in D.changed_paths(_doc(a), _doc(b))] for a, b in zip(stored, incoming)]
    return pd.Series(out, dtype=object)


def _unlike(stored, wanted, path: str, out: list[str]) -> None:
    for key, value in wanted.items():
        held = stored.get(key, D.MISSING) if isinstance(stored, dict) else D.MISSING
        name = f"{path}{key}"
        if isinstance(value, dict):
            _unlike(held, value, f"{name}.", out)
        elif held is D.MISSING or not D.same(held, value):
            out.append(name)


@F.pandas_udf(T.ArrayType(T.StringType()))
def unlike_paths(stored: pd.Series, wanted: pd.Series) -> pd.Series:
    """Dot paths of the values of ``wanted`` that ``stored`` lacks or holds otherwise."""
    found = []
    for a, b in zip(stored, wanted):
        found.append([])
        _unlike(_doc(a), D.parse(b), "", found[-1])
    return pd.Series(found, dtype=object)
