"""Decode formats that Spark cannot read natively by running Python decoders over Arrow batches on the executors."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 10_000
_MAX_BUFFERED_ROWS = 50_000


def decode_rows(
    df: DataFrame,
    input_columns: Sequence[str],
    decode: Callable[..., Iterable[tuple]],
    schema: str | StructType,
) -> DataFrame:
    """Flat-map ``decode`` over the ``input_columns`` of each row, replacing them with the decoded columns."""
    passthrough_columns = [name for name in df.columns if name not in input_columns]
    decoded_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    output_schema = StructType(
        [*(df.schema[name] for name in passthrough_columns), *decoded_schema]
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)
    num_passthrough = len(passthrough_columns)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row[:num_passthrough] + result
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
            for result in decode(*row[num_passthrough:])
        )
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*batch_rows), arrow_schema)
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return df.select(*passthrough_columns, *input_columns).mapInArrow(
        decode_batches, output_schema
    )


def read_all_or_raise(read_rows: Callable[[], Iterator]) -> Iterable:
    """Return the rows of ``read_rows()``, raising any read error before the first row is returned.

    A large file is read twice, once to validate it and once to stream it, to keep memory usage bounded.
    """
    rows = read_rows()
    buffered_rows = list(islice(rows, _MAX_BUFFERED_ROWS))
    return read_rows() if sum(1 for _ in rows) else buffered_rows
