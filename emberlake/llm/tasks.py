"""Helpers for running this package's Python code on executors over size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from threading import Lock
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import emberlake
from emberlake.functions.columns import column
from emberlake.runtime import files
from emberlake.runtime.scratch import scratch_folder

# Number of text bytes or list elements that a task converts to Python objects at a time.
SLICE_SIZE = 1 << 21

_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package source to executors once per application, so they don't need it installed."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(emberlake.__file__).parent
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        zip_path = f"{scratch_folder(spark, 'source')}.zip"
        files.write_bytes(spark, zip_path, zip_buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, zip_path))
        _shipped_app_ids.add(sc.applicationId)


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so each slice's last column holds up to ``SLICE_SIZE`` bytes or elements, plus at most one row."""
    for batch in batches:
        values = batch.columns[-1]
        sizes = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        slice_ids = np.cumsum(sizes.fill_null(0).to_numpy()) // SLICE_SIZE
        _, offsets, lengths = np.unique(
            slice_ids, return_index=True, return_counts=True
        )
        yield from map(batch.slice, offsets, lengths)


def annotate(
    df: DataFrame,
    value: Column,
    func: Callable[[Any], tuple],
    result_ddl: str,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Apply ``func`` to each row's ``value`` and append the result fields to the ``carry`` columns (default: all).

    ``value`` must be non-null binary or an array, and ``result_ddl`` is the DDL schema of the new columns. Each task
    gets its own copy of ``func``, so it can safely cache state.
    """
    return annotate_slices(
        df, value, lambda values: zip(*map(func, values)), result_ddl, carry
    )


def annotate_slices(
    df: DataFrame,
    value: Column,
    func: Callable[[np.ndarray], Iterable[Sequence]],
    result_ddl: str,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Vectorized ``annotate``: ``func`` takes a batch of values and returns one sequence per result column."""
    ship_package(df.sparkSession)
    result_schema = StructType.fromDDL(result_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in result_schema]
    carry_cols = [
        name
        for name in (df.columns if carry is None else carry)
        if name.lower() not in result_schema.names
    ]
    input_df = df.select(
        *(column(name).alias(f"_{i}") for i, name in enumerate(carry_cols)),
        value.alias("_value"),
    )

    def annotate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            *carry_arrays, values = batch.columns
            results = map(
                pa.array, func(values.to_numpy(zero_copy_only=False)), arrow_types
            )
            yield pa.record_batch(
                [*carry_arrays, *results],
                names=[*batch.schema.names[:-1], *result_schema.names],
            )

    output_schema = StructType([*input_df.schema.fields[:-1], *result_schema.fields])
    return input_df.mapInArrow(annotate_batches, output_schema).toDF(
        *carry_cols, *result_schema.names
    )
