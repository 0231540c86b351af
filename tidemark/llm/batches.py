"""Running a function over a table's Arrow batches, as one more column."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from tidemark.functions.shipping import ship_with_tasks
from tidemark.llm.words import text_slices

ship_with_tasks(__name__)


def add_column(df: DataFrame, name: str, ddl: str, start: Callable[[], Callable[[pa.RecordBatch], list]], text: str = "text") -> DataFrame:
    """``df`` with column ``name`` of type ``ddl`` computed from batches.

    ``start`` is called once in every task and returns the function that makes
    the column's values for a batch. Batches are cut so that their texts stay small. A
    column that is already called ``name`` is replaced.
    """
    kept, new = df.drop(name), _parse_datatype_string(ddl)
    schema, kind = StructType([*kept.schema.fields, StructField(name, new)]), to_arrow_type(new)

    def run(batches):
        column = start()
        for batch in batches:
            for part in text_slices(batch, text):
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(column(part), kind)], names=[*part.schema.names, name])

    return kept.mapInArrow(run, schema)
