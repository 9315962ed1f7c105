"""Name comparison key: outer white space removed, Unicode NFC, case folded.

Spark has no Unicode normalisation function, so this is a vectorised
(Arrow-batched) pandas UDF over one string column.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _key(s):
    if s is None:
        return None
    return unicodedata.normalize("NFC", s.strip()).casefold()


@pandas_udf(StringType())
def _name_key(names: pd.Series) -> pd.Series:
    return names.map(_key, na_action="ignore")


def name_key(c: Column) -> Column:
    return _name_key(c)
