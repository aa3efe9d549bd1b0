"""Stateful scans, in which each row depends on the state produced by the previous row.

A short series is scanned once. The slices of a long series are first scanned in parallel from a
speculative initial state. Each slice then takes the exit state of its predecessor and is rescanned
if that differs from the state it used, until the states converge. The result equals that of a
single sequential scan. Recurrences that quickly become independent of their initial state converge
in two or three passes. Those that may depend on it indefinitely supply a `SliceSummarizer`, which
allows all entry states to be computed in a single pass.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickscope.series.groups import Columns, columns_by_name, spread, group_start_mask
from tickscope.series.ordered import SLICE, Series
from tickscope.sources.scratch import materialize

State = list[float]
Step = Callable[[np.ndarray, State], tuple[Columns, State]]

_UNSLICED = -1


class SliceSummarizer(NamedTuple):
    """`summarize` reduces a slice to a summary, which `cross` uses to map entry to exit state."""

    summarize: Callable[[np.ndarray], np.ndarray]
    cross: Callable[[np.ndarray, State], State]


def stateful_scan(
    series: Series,
    value_column: str,
    step: Step,
    output_schema: str,
    summarizer: SliceSummarizer | None = None,
) -> DataFrame:
    """Add the columns computed by `step` over each series. The sort order must have no ties.

    `step` takes consecutive values and the preceding state (empty at the start of a series). It
    returns the columns declared in `output_schema` and the updated state.
    """
    columns = series.to_frame().columns
    keys = [*series.keys, "_piece"]
    if series.has_cuts:
        # Merge each boundary row into the preceding slice: a single row is too few to converge
        # from an incorrect initial state.
        slice_id = F.coalesce(F.shiftright(SLICE, 1), F.lit(_UNSLICED))
        df = series.rows.select(*columns, slice_id.alias("_piece"))
        sliced_df = df.where(F.col("_piece") != _UNSLICED).select(
            *keys, *series.order, value_column
        )
        if summarizer is None:
            entry_states = _resolve_entry_states(
                materialize(sliced_df), series, value_column, step
            )
        else:
            entry_states = _propagate_entry_states(
                sliced_df, series, value_column, summarizer
            )
    else:
        df = series.to_frame().withColumn("_piece", F.lit(_UNSLICED))
        entry_states = None

    schema = StructType([*series.to_frame().schema, *StructType.fromDDL(output_schema)])
    arrow_schema = to_arrow_schema(schema)

    def emit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, results, _ in _scan_batches(batches, keys, value_column, step):
            outputs = {
                name: np.concatenate([part[name] for part in results])
                for name in results[0]
            }
            yield from pa.table(
                {**columns_by_name(batch), **outputs}, arrow_schema
            ).to_batches()

    sorted_df = _prepare_scan_input(
        df, entry_states, keys, series.order, series.unsorted_rows
    )
    return sorted_df.mapInArrow(emit_rows, schema)


def _propagate_entry_states(
    df: DataFrame, series: Series, value_column: str, summarizer: SliceSummarizer
) -> DataFrame:
    """Compute each slice's `_entry` state by propagating state through the slice summaries."""
    keys = [*series.keys, "_piece"]
    order = [(name, "ascending") for name in series.order]
    key_ddl = df.select(*keys).schema.toNullable().toDDL()
    list_type = pa.list_(pa.float64())

    def summarize_slice(table: pa.Table) -> pa.Table:
        summary = summarizer.summarize(table.sort_by(order)[value_column].to_numpy())
        return table.select(keys)[:1].append_column(
            "_summary", pa.array([summary], list_type)
        )

    def propagate_states(table: pa.Table) -> pa.Table:
        table, states = table.sort_by("_piece"), [[]]
        for summary in table["_summary"][:-1]:
            states.append(summarizer.cross(summary.values.to_numpy(), states[-1]))
        return table.select(keys).append_column("_entry", pa.array(states, list_type))

    summaries = df.groupBy(*keys).applyInArrow(
        summarize_slice, f"{key_ddl}, _summary array<double>"
    )
    by_series = summaries.groupBy(*series.keys)
    return materialize(
        by_series.applyInArrow(propagate_states, f"{key_ddl}, _entry array<double>")
    )


def _resolve_entry_states(
    df: DataFrame, series: Series, value_column: str, step: Step
) -> DataFrame:
    """Compute the `_entry` state of each slice of the long series by fixed-point iteration."""
    keys = [*series.keys, "_piece"]
    schema = StructType.fromDDL(
        f"{df.select(*keys).schema.toDDL()}, _entry array<double>, _exit array<double>"
    )
    arrow_schema = to_arrow_schema(schema)

    def emit_exit_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        latest_states = {}
        for _, _, batch_states in _scan_batches(batches, keys, value_column, step):
            latest_states.update(batch_states)
        yield pa.RecordBatch.from_pylist(list(latest_states.values()), arrow_schema)

    # A slice that left its state unchanged is expected to do so again, so a single pass can
    # propagate a state across any number of such slices.
    slice_window = Window.partitionBy(*series.keys).orderBy("_piece")
    preceding = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    changed_exit = F.when(F.col("_exit") != F.col("_entry"), F.col("_exit"))
    propagated_state = F.coalesce(
        F.last(changed_exit, ignorenulls=True).over(preceding), _empty_state()
    )
    has_converged = F.col("_handed_over") == F.col("_entry")

    row_count = df.count()
    scanned_df = _prepare_scan_input(
        df, None, keys, series.order, row_count
    ).mapInArrow(emit_exit_states, schema)
    while True:
        slice_states = materialize(
            scanned_df.withColumn("_handed_over", propagated_state)
        )
        stale_slices = slice_states.where(~has_converged).select(
            *keys, F.col("_handed_over").alias("_entry")
        )
        if stale_slices.isEmpty():
            return slice_states.select(*keys, "_entry")
        stale_df = df.join(F.broadcast(stale_slices), keys, "left_semi")
        scanned_df = (
            _prepare_scan_input(stale_df, stale_slices, keys, series.order, row_count)
            .mapInArrow(emit_exit_states, schema)
            .unionByName(slice_states.where(has_converged).drop("_handed_over"))
        )


def _prepare_scan_input(
    df: DataFrame,
    entry_states: DataFrame | None,
    keys: Sequence[str],
    order: Sequence[str],
    row_count: int,
) -> DataFrame:
    entry_state = _empty_state()
    if entry_states is not None:
        # Safe to broadcast: there is one row per slice, and `Series` bounds the slice count.
        df = df.join(F.broadcast(entry_states), list(keys), "left")
        entry_state = F.coalesce("_entry", entry_state)
    return spread(
        df.withColumn("_entry", entry_state), keys, row_count
    ).sortWithinPartitions(*keys, *order)


def _empty_state() -> Column:
    # Avoid null: Spark takes quadratic time to convert consecutive null arrays to Arrow.
    return F.array().cast("array<double>")


def _scan_batches(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    value_column: str,
    step: Step,
) -> Iterator[tuple[pa.RecordBatch, list[Columns], dict[tuple, dict]]]:
    """Scan sorted batches sequentially, preserving a slice's state across batch boundaries.

    Yields each batch, the outputs for each slice in it, and the current states of those slices.
    """
    current_key, state = None, None
    for batch in batches:
        starts = np.flatnonzero(group_start_mask(batch, keys))
        first_rows = batch.select([*keys, "_entry"]).take(starts).to_pylist()
        values = batch[value_column].to_numpy()
        results, slice_states = [], {}
        for first_row, (start, end) in zip(
            first_rows, pairwise([*starts, batch.num_rows]), strict=True
        ):
            slice_key = tuple(first_row[key] for key in keys)
            if slice_key != current_key:
                current_key = slice_key
                state = first_row["_entry"]
            result, state = step(values[start:end], state)
            results.append(result)
            slice_states[slice_key] = {**first_row, "_exit": state}
        if results:
            yield batch, results, slice_states
