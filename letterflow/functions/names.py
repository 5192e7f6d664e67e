"""Name keys that match an insured regardless of case, spacing and accents.

Unicode NFC normalisation has no built-in Spark expression, so the key is
computed by a vectorised pandas UDF (Arrow batches, no per-row round trip):
NFC, trim, collapse inner white space to one space, lower-case.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions to the Python workers by value, so executors
# can evaluate the UDF without the package being installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _key(name: object) -> object:
    if name is None or (isinstance(name, float) and pd.isna(name)):
        return None
    return " ".join(unicodedata.normalize("NFC", name).split()).lower()


@F.pandas_udf(T.StringType())
def _name_key(names: pd.Series) -> pd.Series:
    return names.map(_key, na_action="ignore")


def name_key(c: Column | str) -> Column:
    """NFC-normalised, trimmed, space-collapsed, lower-cased name; NULL stays NULL."""
    return _name_key(F.col(c) if isinstance(c, str) else c)
