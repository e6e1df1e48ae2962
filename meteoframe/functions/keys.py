"""Hash keys for facts, hubs, links, satellites and versions.

A key is the lower-case hex MD5 of the UTF-8 text of its values joined by '-'.
Each value prints in a fixed way so the key does not depend on Spark settings:
doubles as the shortest plain decimal without '.0', whole numbers as digits,
timestamps as 'yyyy-MM-dd HH:mm:ss.SSS', strings unchanged.  NULL (and NaN)
print as the placeholder below.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoframe.functions.text import plain_double_text, timestamp_millis_text

# Text that stands for a missing value inside a key.
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"
SEPARATOR = "-"


def key_part(c: Column, dtype: T.DataType) -> Column:
    """Text of one key value of type ``dtype``, with the NULL placeholder."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = F.when(~F.isnan(c), plain_double_text(c))
    elif isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        text = timestamp_millis_text(c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(NULL_PLACEHOLDER))


def hash_key(parts: list[Column], separator: str = SEPARATOR) -> Column:
    """MD5 hex of already rendered key parts."""
    return F.md5(F.concat_ws(separator, *parts))


def surrogate_key(df: DataFrame, *names: str, separator: str = SEPARATOR) -> Column:
    """Key over columns of ``df``; printers are picked from the column types."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return hash_key([key_part(F.col(n), types[n]) for n in names], separator)
