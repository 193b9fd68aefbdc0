"""Helpers for running Python functions inside Spark tasks over Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from stockyard.functions.columns import ColumnOrName

# Limits how many rows are materialized as Python objects at a time.
_BATCH_SIZE = 256

type GroupFunction = Callable[[Iterator[dict]], Iterable[tuple]]


def map_values(
    column: Column, func_factory: Callable[[], Callable], result_type: str
) -> Column:
    """Apply a function to every value of a column. `func_factory` creates the function once per task."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            results = batched((func(value.as_py()) for value in batch), _BATCH_SIZE)
            yield pa.chunked_array(
                [pa.array(chunk, arrow_type) for chunk in results], arrow_type
            ).combine_chunks()

    # The UDF is deterministic. Marking it nondeterministic only stops the optimizer from re-evaluating it in a filter.
    return F.arrow_udf(apply, result_type).asNondeterministic()(column)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func_factory: Callable[[], GroupFunction],
    schema: str,
    order_by: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Stream each group's rows, sorted by `order_by`, through a function that `func_factory` creates once per task."""
    return map_adjacent_groups(
        df.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        keys,
        func_factory,
        schema,
    )


def map_adjacent_groups(
    df: DataFrame,
    keys: Sequence[str],
    func_factory: Callable[[], GroupFunction],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, but without a shuffle: each run of consecutive rows with equal keys is a group."""
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        func = func_factory()
        chunks = (
            batch.slice(offset, _BATCH_SIZE)
            for batch in batches
            for offset in range(0, len(batch), _BATCH_SIZE)
        )
        groups = groupby(
            (row for chunk in chunks for row in chunk.to_pylist()), itemgetter(*keys)
        )
        for results in batched(
            (result for _, group in groups for result in func(group)), _BATCH_SIZE
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    return df.mapInArrow(apply, schema)
