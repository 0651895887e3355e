"""String expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def to_symbol(product_id: Column) -> Column:
    """Exchange product id to trading symbol: every '-' removed (``BTC-USD`` -> ``BTCUSD``)."""
    return F.replace(product_id, F.lit("-"), F.lit(""))


def excerpt(text: Column, limit: int = 200) -> Column:
    """The first ``limit`` characters, counted in code points, not bytes."""
    return F.substring(text, 1, limit)


def json_object(text: Column, schema: StructType) -> Column:
    """The fields of a text that is exactly one JSON object; null for any other text.

    Read as a list of one: the parser alone would take the first of several objects and stop there.
    A wrongly typed field is null.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(schema), {"allowSingleQuotes": "false"})
    return F.transform(F.array(listed), lambda found: F.when(F.size(found) == 1, found[0]))[0]
