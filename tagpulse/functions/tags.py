"""Tag spelling helpers.

Counting compares tags exactly as written. The normal form here is only used
to find spellings of one tag that exact matching keeps apart.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, functions as F, types as T


def _normal_form(tag: str | None) -> str | None:
    if tag is None:
        return None
    return unicodedata.normalize("NFC", tag.strip().lstrip("#")).lower()


@F.pandas_udf(T.StringType())
def _normal_form_udf(tags: pd.Series) -> pd.Series:
    known = {tag: _normal_form(tag) for tag in tags.dropna().unique()}
    return pd.Series([known.get(tag) for tag in tags], dtype=object)


# What Python's strip() removes from ASCII text.
_ASCII_SPACE = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f"


def normalized_tag(tag: Column) -> Column:
    """Trim white space, drop leading '#', Unicode NFC, then full lower case.

    Spark has no built-in Unicode normalisation, so tags with other than ASCII characters run
    through an Arrow-batched pandas UDF; the others stay in the JVM. It is declared
    nondeterministic so that the optimizer moves no filter on its result below a group-by.
    """
    is_ascii = F.octet_length(tag) == F.char_length(tag)
    plain = F.lower(F.ltrim(F.btrim(tag, F.lit(_ASCII_SPACE)), F.lit("#")))
    other = _normal_form_udf.asNondeterministic()(F.when(~is_ascii, tag))
    return F.when(is_ascii, plain).otherwise(other)
