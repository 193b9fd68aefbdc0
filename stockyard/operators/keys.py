"""Surrogate key generation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def assign_ids(
    df: DataFrame,
    id_column: str,
    key_columns: Sequence[str],
    after: int = 0,
    slots: int = 2**32,
) -> DataFrame:
    """Prepend a column of unique ids greater than `after`. Rows must be unique on `key_columns`.

    Rows are hashed into slots and numbered within each slot, which avoids a single-partition window. The ids
    depend only on the set of keys, so they are deterministic across task retries and branches of the same plan.
    """
    slot = F.pmod(F.xxhash64(*key_columns), F.lit(slots))
    index_in_slot = (
        F.row_number().over(Window.partitionBy(slot).orderBy(*key_columns)).cast("long")
        - 1
    )
    return df.select((index_in_slot * slots + slot + (after + 1)).alias(id_column), "*")
