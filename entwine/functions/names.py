"""Identity-name helpers: Unicode normal forms and trigram sets."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Zero-width characters removed from names: ZERO WIDTH SPACE, ZERO WIDTH NON-JOINER,
# ZERO WIDTH JOINER and ZERO WIDTH NO-BREAK SPACE.
ZERO_WIDTH = "\u200b\u200c\u200d\ufeff"
_DROP_ZERO_WIDTH = str.maketrans("", "", ZERO_WIDTH)


def normal_name(name: str | None) -> str | None:
    """NFKC, zero-width characters removed, surrounding white space stripped, case folded."""
    if name is None:
        return None
    text = unicodedata.normalize("NFKC", name).translate(_DROP_ZERO_WIDTH).strip()
    return text.casefold()


@F.pandas_udf(T.StringType())
def normal_name_column(names: pd.Series) -> pd.Series:
    return names.map(normal_name)


def trigram_set(name: Column) -> Column:
    """Distinct trigrams of a name: lower-cased, split into runs of letters and digits, each word
    padded with two spaces before and one after. Native expressions only."""
    words = F.regexp_extract_all(F.lower(name), F.lit("[\\p{L}\\p{N}]+"), 0)
    padded = F.transform(words, lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    grams = F.transform(padded, lambda p: F.transform(
        F.sequence(F.lit(1), F.length(p) - 2), lambda i: F.substring(p, i, 3)))
    return F.array_distinct(F.flatten(grams))
