"""Missing-value tests that pick the right check for each column type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_missing(col_name: str, dtype: T.DataType, nan_text: bool = True) -> Column:
    """True where the value is missing.

    Null always counts.  Float and double columns also count NaN.  With
    ``nan_text``, string columns count text that reads as the number NaN (any
    letter case, surrounding spaces ignored).  Other types count null only,
    so no value can raise a cast error.
    """
    c = F.col("`" + col_name.replace("`", "``") + "`")
    test = c.isNull()
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        test = test | F.isnan(c)
    elif nan_text and isinstance(dtype, T.StringType):
        test = test | (F.lower(F.trim(c)) == F.lit("nan"))
    return F.coalesce(test, F.lit(False))
