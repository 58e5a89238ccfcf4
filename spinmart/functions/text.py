"""Text normalisation."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, regexp_replace, trim


def normalise_text(text: Column | str) -> Column:
    """Normalise text to lowercase Unicode NFC, collapse repeated spaces and trim both ends."""

    # Spark has no Unicode normalisation. A nested UDF is pickled by value, so executors don't need this package.
    @pandas_udf("string")
    def to_lowercase_nfc(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC").str.lower()

    return trim(regexp_replace(to_lowercase_nfc(text), " +", " "))
