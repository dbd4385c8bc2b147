"""Order inside groups of any size: running values without a task per group."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from revlens.llm.staging import staged

#: A slice holds at most this many neighbouring rows of one group.
SLICE_ROWS = 1 << 14


def sliced(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """Sort rows by group and order, and add ``at`` and ``slice``.

    ``at`` grows along the sorted rows, by one from row to row of the same
    group and slice.  A group that is larger than a task's share spreads over
    many tasks and slices.
    """
    keys = [F.col(group).asc_nulls_first(), *order]
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return staged(ranged.withColumn("at", F.monotonically_increasing_id()), "sliced").withColumn(
        "slice", F.floor(F.col("at") / SLICE_ROWS)
    )


def within_slice(group: str) -> Window:
    """The rows of a slice up to the present one."""
    return Window.partitionBy(group, "slice").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)


def earlier_slices(group: str) -> Window:
    """The slices of a group before the present one, in a table of one row per slice."""
    return Window.partitionBy(group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)


def joined_sha256(pieces: DataFrame, group: list[str], order: list[str], piece: str, separator: str, name: str) -> DataFrame:
    """SHA-256 of each group's pieces joined in order: the group's columns and ``name``.

    A digest runs over its bytes one after the other, so each group is read by
    one task, as a stream: the task holds one batch of rows, never a group.
    """
    schema = StructType([pieces.schema[c] for c in group] + [StructField(name, StringType())])
    between = separator.encode()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present, digest = None, None
        for batch in batches:
            done = []
            for *key, text in zip(*(column.to_pylist() for column in batch.columns)):
                if digest is None or key != present:
                    if digest is not None:
                        done.append((*present, digest.hexdigest()))
                    present, digest = key, hashlib.sha256()
                else:
                    digest.update(between)
                digest.update(text.encode())
            if done:
                yield table(done)
        if digest is not None:
            yield table([(*present, digest.hexdigest())])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], arrow)

    arrow = to_arrow_schema(schema)
    ordered = pieces.repartition(*group).sortWithinPartitions(*group, *order)
    return ordered.select(*group, piece).mapInArrow(digests, schema)
