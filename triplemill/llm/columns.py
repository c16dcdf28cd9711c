"""Add the results of an operator to a table without a shuffle, and without disturbing its other columns."""

import uuid
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from triplemill.llm.arrays import release_memory, runs
from triplemill.scale.frames import with_column_evaluated_once


def sanitize_text(name: str) -> Column:
    """A text column with null as the empty text, and U+FFFD for bytes that are not UTF-8."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def unused_name(purpose: str) -> str:
    """A name for a working column that no input has."""
    return f"_{purpose}_{uuid.uuid4().hex}"


def let(*arguments: Column | Callable[..., Column]) -> Column:
    """Compute each value once, however often it is used by the function that comes last and takes them all."""
    value, *others, body = arguments
    once = transform(
        array(value),
        lambda bound: let(*others, partial(body, bound)) if others else body(bound),
    )
    return once[0]


def with_struct_fields(frame: DataFrame, result: Column) -> DataFrame:
    """Add each field of a costly struct as a column. The struct is computed once per row."""
    name = unused_name("result")
    frame = with_column_evaluated_once(frame, name, result)
    return frame.withColumns(
        {field: col(name)[field] for field in frame.schema[name].dataType.names}
    ).drop(name)


def with_computed_columns(
    frame: DataFrame, source: Column, compute: Callable[[pa.Array], dict], fields: str
) -> DataFrame:
    """Add the ``fields`` that ``compute`` derives from a non-null column of texts or arrays.

    Only that column travels to Python, where ``compute`` gets it in slices of bounded size and returns one
    sequence of values per field.
    """
    struct = StructType.fromDDL(fields)
    schema = to_arrow_schema(struct)

    @arrow_udf(struct)
    def computed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        for batch in batches:
            sizes = (
                batch.value_lengths()
                if pa.types.is_list(batch.type)
                else pc.binary_length(batch)
            )
            for run in runs(sizes.to_numpy()):
                yield pa.record_batch(
                    compute(batch[run]), schema=schema
                ).to_struct_array()

    return with_struct_fields(frame, computed(source))
