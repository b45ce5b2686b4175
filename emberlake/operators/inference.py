"""Column type inference from a full scan of string values, for sources without declared types."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, lit, when

from emberlake.functions import cells

# Narrowest to widest. A missing value requires at least a double, because integer columns are treated as non-nullable.
PARSERS = {"bigint": cells.whole_number, "double": cells.number, "string": cells.value}
TYPES = tuple(PARSERS)


def type_rank(name: str) -> Column:
    """Return the index in ``TYPES`` of each value's narrowest type. The maximum determines the column type."""
    fits_double = cells.value(name).isNull() | cells.number(name).isNotNull()
    return when(cells.is_short_integer(name), 0).when(fits_double, 1).otherwise(2)


def with_inferred_types(
    df: DataFrame, declared_columns: Collection[str] = ()
) -> DataFrame:
    """Convert each string column not in ``declared_columns`` to the narrowest type that fits all its values.

    Numeric-looking codes lose their leading zeros, so the load never uses this as an automatic fallback.
    """
    names = [
        name
        for name, data_type in df.dtypes
        if data_type == "string" and name not in declared_columns
    ]
    ranks = df.agg(
        array(*(coalesce(F.max(type_rank(name)), lit(2)) for name in names))
    ).first()[0]
    return df.withColumns(
        {name: PARSERS[TYPES[rank]](name) for name, rank in zip(names, ranks)}
    )
