"""Exact sequential processing per key, for rules where a call's outcome depends on earlier outcomes.

A running sum cannot evaluate such rules: with a balance of 100, the prices 80, 50 and 20 must give accept,
reject, accept. Each key's calls are therefore folded in order, in blocks of bounded size.

Most keys fit in one block. The blocks of a hot key are evaluated speculatively in parallel, each from an
estimate of its opening state. The result, a trial, is valid for every opening state that gives the same
outcomes. A sequential scan over the trials, one step per block, then refines the estimates, and only blocks
whose trial is invalid for their new estimate are recomputed. The scan is exact up to the first such block,
so the accuracy of the estimates affects only the number of iterations, never the result.
"""

import logging
from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    first,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
)

from opsmart.functions.numbers import integer_quotient
from opsmart.operators.sequences import add_row_numbers
from opsmart.sources.scratch import materialize, scratch_table

log = logging.getLogger(__name__)

BLOCK_ROWS = 65_536
_CHUNK_ROWS = 64
_BROADCAST_ROWS = 1_000_000

FoldStep = Callable[[Column, Column], Column]


class Fold(Protocol):
    """Per-call and per-block state transitions for a key. `reads` lists the required input columns."""

    reads: Sequence[str]

    def step(self, state: Column, call: Column) -> Column:
        """Return the state after applying one call."""

    def attempt(self, opening_state: Column, calls: Column) -> Column:
        """Evaluate a block from `opening_state` and return a trial: a compact summary of its effect."""

    def holds(self, opening_state: Column, trial: Column) -> Column:
        """Return whether `trial` is valid for `opening_state`. Must be true for the state it was computed from."""

    def leap(self, opening_state: Column, trial: Column) -> Column:
        """Return the state after a block: exact if `trial` is valid for `opening_state`, otherwise an estimate."""


def fold_in_order(
    calls: DataFrame,
    key: str,
    order_col: str,
    state_col: str,
    fold: Fold,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Replace `state_col`, which holds each key's initial state, with the state just before each call.

    `order_col` must be unique within a key. Calls with a null key or state pass through unchanged.
    """
    input_df = materialize(calls)
    calls = input_df.select(key, order_col, state_col, *fold.reads).dropna(
        subset=[key, state_col]
    )

    def group_into_blocks(rows: DataFrame, block_id: Column) -> DataFrame:
        sorted_calls = sort_array(collect_list(struct(order_col, *fold.reads)))
        return rows.groupBy(key, block_id.alias("block")).agg(
            first(state_col).alias("start"), sorted_calls.alias("calls")
        )

    def build_single_blocks(rows: DataFrame) -> DataFrame:
        return group_into_blocks(rows, lit(0)).select(
            key, "calls", col("start").alias("opening")
        )

    def split_hot_keys(rows: DataFrame) -> DataFrame:
        block_id = integer_quotient(col("_position") - 1, lit(block_rows))
        return _add_opening_states(
            materialize(
                group_into_blocks(
                    add_row_numbers(rows, [key, order_col], "_position"), block_id
                )
            ),
            key,
            fold,
        )

    hot_keys = calls.groupBy(key).count().filter(col("count") > block_rows).select(key)
    if hot_key_count := hot_keys.count():
        hot_keys = _broadcast_if_small(hot_keys, hot_key_count)
        blocks = build_single_blocks(calls.join(hot_keys, key, "left_anti")).union(
            split_hot_keys(calls.join(hot_keys, key, "left_semi"))
        )
    else:
        blocks = build_single_blocks(calls)
    folded_df = input_df.join(
        _expand_blocks(blocks, key, fold.step).select(key, order_col, "opening"),
        [key, order_col],
        "left",
    )
    return materialize(
        folded_df.withColumn(state_col, coalesce("opening", state_col)).select(
            *input_df.columns
        )
    )


def _add_opening_states(blocks: DataFrame, key: str, fold: Fold) -> DataFrame:
    """Add the exact `opening` state to each hot-key block, recomputing stale trials until none remain."""
    opening_state = col("opening")
    trial = col("trial")
    block_count = blocks.count()
    pending_blocks = blocks.withColumn("opening", col("start"))
    valid_trials = None
    while True:
        new_trials = pending_blocks.select(
            key,
            "block",
            "start",
            fold.attempt(opening_state, col("calls")).alias("trial"),
        )
        with scratch_table(
            new_trials if valid_trials is None else new_trials.unionByName(valid_trials)
        ) as trials:
            sorted_trials = sort_array(collect_list(struct("block", "start", "trial")))
            trials_by_key = trials.groupBy(key).agg(
                first("start").alias("opening"), sorted_trials.alias("calls")
            )
            estimates = _expand_blocks(
                trials_by_key, key, lambda state, block: fold.leap(state, block.trial)
            )
            block_states = materialize(
                estimates.withColumn("stale", ~fold.holds(opening_state, trial))
            )
        opening_cols = [key, "block", "opening"]
        stale_count = block_states.filter("stale").count()
        log.info("%d of %d blocks must be tried again", stale_count, block_count)
        if not stale_count:
            exact_states = _broadcast_if_small(
                block_states.select(*opening_cols), block_count
            )
            return blocks.join(exact_states, [key, "block"]).select(
                key, "calls", "opening"
            )
        pending_blocks = blocks.join(
            _broadcast_if_small(
                block_states.filter("stale").select(*opening_cols), stale_count
            ),
            [key, "block"],
        )
        valid_trials = block_states.filter("NOT stale").select(*new_trials.columns)


def _expand_blocks(blocks: DataFrame, key: str, step: FoldStep) -> DataFrame:
    """Explode blocks into one row per call, with the state before the call as `opening`.

    Accumulating states over an array copies the accumulator at every step. Splitting each block into
    small chunks first keeps those copies small.
    """
    chunk_starts = sequence(lit(1), F.size("calls"), lit(_CHUNK_ROWS))
    chunked_blocks = blocks.withColumn(
        "calls",
        transform(chunk_starts, lambda start: F.slice("calls", start, _CHUNK_ROWS)),
    )
    chunks = _explode_with_states(
        chunked_blocks, key, lambda state, chunk: aggregate(chunk, state, step)
    )
    return _explode_with_states(chunks, key, step).select(key, "calls.*", "opening")


def _explode_with_states(blocks: DataFrame, key: str, step: FoldStep) -> DataFrame:
    def append_next_state(states: Column, item: Column) -> Column:
        return concat(states, array(step(element_at(states, -1), item)))

    state_array_type = f"array<{blocks.schema['opening'].dataType.simpleString()}>"
    all_but_last = F.slice("calls", 1, F.size("calls") - 1)
    states = aggregate(
        all_but_last, array("opening").cast(state_array_type), append_next_state
    )
    return blocks.select(
        key, inline(arrays_zip("calls", states)).alias("calls", "opening")
    )


def _broadcast_if_small(rows: DataFrame, size: int) -> DataFrame:
    return broadcast(rows) if size <= _BROADCAST_ROWS else rows
