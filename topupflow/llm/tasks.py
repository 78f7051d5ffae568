"""Run vectorized Arrow functions on the executors in size-bounded chunks."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from topupflow.operators.columns import unique_column_name
from topupflow.shipping import ship_package

# Small enough for a chunk's working arrays to fit in the CPU cache.
CHUNK_SIZE = 1 << 18


def _iter_chunks(batch: pa.StructArray) -> Iterator[list[pa.Array]]:
    """Yield the batch's columns in chunks of about ``CHUNK_SIZE`` bytes or elements, measured on the first column."""
    columns = batch.flatten()
    first_col = columns[0]
    if pa.types.is_primitive(first_col.type):
        yield columns
        return
    sizes = (
        (
            pc.list_value_length
            if pa.types.is_nested(first_col.type)
            else pc.binary_length
        )(first_col)
        .fill_null(0)
        .to_numpy()
    )
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // CHUNK_SIZE, prepend=-1)
    )
    for start, end in zip(starts, [*starts[1:], len(first_col)]):
        yield [column[start:end] for column in columns]


def apply_arrow_function(
    df: DataFrame,
    function: Callable[..., Sequence],
    inputs: Sequence[Column | str],
    schema: str,
) -> DataFrame:
    """Apply ``function`` as an Arrow UDF and add the columns in ``schema``, replacing any of the same name.

    ``function`` receives one Arrow array per input and returns one array or list per output column.
    Pass the largest input first, as it determines the chunking. Only ``inputs`` are serialized to Python.
    """
    ship_package(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    @F.arrow_udf(output_schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _iter_chunks(batch):
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(function(*chunk), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    input_cols = [
        (F.col(col) if isinstance(col, str) else col).alias(f"_{index}")
        for index, col in enumerate(inputs)
    ]
    result_col = unique_column_name("result", df)
    # Wrap the UDF in a generator (explode) so it runs once, however many downstream filters and columns use it.
    result_df = df.withColumn(
        result_col, F.explode(F.array(compute(F.struct(*input_cols))))
    )
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in output_schema.names}
    ).drop(result_col)
