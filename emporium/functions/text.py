"""Text normalisation for free-text and place-name columns.

Spark has no Unicode normalisation built in, so accent folding is a small
vectorised pandas UDF (Arrow batches). Callers apply it to *distinct* values
and join the result back, so the Python work grows with the vocabulary rather
than with the rows. Everything else is built-in string functions.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Maximal runs of Unicode letters (Java regular expression).
LETTER_RUN = r"\p{L}+"


def _accent_folder():
    # Built inside a function so that Spark ships the code with the task
    # instead of importing this package on every worker.
    def fold(texts: pd.Series) -> pd.Series:
        import unicodedata

        def one(text: str) -> str:
            decomposed = unicodedata.normalize("NFD", text)
            return "".join(ch for ch in decomposed if not unicodedata.combining(ch))

        return texts.map(one, na_action="ignore")

    return pandas_udf(fold, StringType())


def fold_accents(c: Column) -> Column:
    """NFD-decompose each text and drop its combining marks ('Não' -> 'Nao')."""
    return _accent_folder()(c)


def squeeze_spaces(c: Column) -> Column:
    """Collapse every run of white space to one space and trim the ends."""
    return F.trim(F.regexp_replace(c, r"\s+", " "))


def canonical_text(c: Column) -> Column:
    """Lower case with white space runs collapsed and ends trimmed (accents kept)."""
    return squeeze_spaces(F.lower(c))
