"""Exact accept/reject decisions for moves between locations with limited capacity.

Each accepted move frees capacity for later moves. Locations that no item connects are independent, so moves
are partitioned into conflict groups that are resolved in parallel. A group that fits in one block is folded
sequentially.

Larger groups are resolved by fixed-point iteration. Given the departures from a location, running totals
decide all moves into it at once, so each pass derives the departures from tentative decisions and then
re-evaluates those decisions. A decision depends only on earlier ones, so everything up to the first change is
final. Those moves are materialized and removed from the working set, and their effects are propagated to the
remaining moves. This converges quickly, even for a hot location.

A chain of dependent moves would advance by only one move per pass. When convergence stalls, the earlier half
of each group is therefore resolved recursively before the later half. The number of passes per move then
grows only logarithmically with the length of the chain.
"""

import logging
import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    get,
    inline,
    lit,
    max_by,
    percentile_approx,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from opsmart.functions.numbers import zero_if_null
from opsmart.operators.components import connected_components
from opsmart.operators.joins import join_skewed
from opsmart.operators.sequences import add_running_aggregates
from opsmart.sources.scratch import materialize, scratch_table

log = logging.getLogger(__name__)

# The fold rescans its block for every move. At this size it costs about as much as the iterative passes.
BLOCK_ROWS = 8_192

_MOVE_COLUMNS = ["group", "seq", "item", "start", "target", "room", "accepted"]
_DECISION_COLUMNS = ["seq", "item", "target", "accepted", "origin"]


def apply_moves_in_order(moves: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Apply moves in `seq` order, returning each move's `accepted` flag and its item's `origin`.

    Each move transfers an `item` to a `target`. `start` is the item's location and `room` is the target's
    available capacity, both before any moves. `room` is negative if the target is over capacity, and null
    if it is unlimited. A move is rejected if its target is null or currently full, even if the item is
    already there.
    """
    return _resolve_moves(
        _assign_conflict_groups(moves).withColumn("accepted", lit(False)), block_rows
    )


def _assign_conflict_groups(moves: DataFrame) -> DataFrame:
    """Assign the same `group` to all moves of an item, and of items that share a capacity-limited target."""
    limited_df = moves.filter("room IS NOT NULL AND target IS NOT NULL").selectExpr(
        "item", "target AS place"
    )
    starts_df = moves.selectExpr("item", "start AS place")
    locations_df = limited_df.union(
        join_skewed(
            starts_df, limited_df.select("place").distinct(), ["place"], "left_semi"
        )
    )
    locations_df = materialize(locations_df.distinct())
    item_nodes_df = locations_df.groupBy("item").agg(F.min("place").alias("node"))
    components_df = connected_components(
        join_skewed(locations_df, item_nodes_df, ["item"]).select("place", "node")
    )
    groups_df = join_skewed(item_nodes_df, components_df, ["node"]).select(
        "item", coalesce("component", "node").alias("group")
    )
    return join_skewed(moves, groups_df, ["item"]).withColumn(
        "group", coalesce("group", "item", "seq")
    )


def _resolve_moves(moves: DataFrame, block_rows: int) -> DataFrame:
    result_dfs = []
    prev_change_count = math.inf
    stalled = False
    while True:
        sizes_df = moves.groupBy("group").agg(
            count("*").alias("size"), percentile_approx("seq", 0.5).alias("middle")
        )
        with scratch_table(
            join_skewed(moves.select(*_MOVE_COLUMNS), sizes_df, ["group"])
        ) as sized_moves_df:
            is_small = col("size") <= block_rows
            small_count, large_count = sized_moves_df.agg(
                count_if(is_small), count_if(~is_small)
            ).first()
            log.info(
                "Folding %d moves of small groups; %d moves are in large ones",
                small_count,
                large_count,
            )
            if not large_count:
                return materialize(
                    reduce(DataFrame.unionByName, result_dfs, _fold(sized_moves_df))
                )
            if small_count:
                result_dfs.append(materialize(_fold(sized_moves_df.filter(is_small))))
            large_df = sized_moves_df.filter(~is_small)
            if stalled:
                resolved_df, pending_df = _resolve_moves(
                    large_df.filter("seq <= middle"), block_rows
                ), large_df.filter("seq > middle")
                prev_change_count, stalled = math.inf, False
            else:
                resolved_df, pending_df, change_count = _improve(large_df)
                prev_change_count, stalled = (
                    change_count,
                    4 * change_count > 3 * prev_change_count,
                )
            result_dfs.append(resolved_df)
            moves = materialize(
                _propagate_state(resolved_df, pending_df.select(*_MOVE_COLUMNS))
            )


def _fold(moves: DataFrame) -> DataFrame:
    """Evaluate each group's moves sequentially. The state tracks accepted moves, most recent first."""

    def apply_move(state: Column, move: Column) -> Column:
        def count_at_target(locations: Column) -> Column:
            return size(locations) - size(array_remove(locations, move.target))

        latest_index = array_position(state.moved, move["item"]).cast("int") - 1
        origin = coalesce(get(state.entered, latest_index), move.start)
        has_capacity = move.room.isNull() | (
            move.room + count_at_target(state.left) > count_at_target(state.entered)
        )
        state_with_origin = state.withField(
            "origins", concat(state.origins, array(origin))
        )
        new_entries = {
            "seqs": move.seq,
            "moved": move["item"],
            "entered": move.target,
            "left": origin,
        }
        updated_fields = (
            concat(array(value), state[name]).alias(name)
            for name, value in new_entries.items()
        )
        accepted_state = struct(
            *updated_fields, state_with_origin.origins.alias("origins")
        )
        return when(move.target.isNotNull() & has_capacity, accepted_state).otherwise(
            state_with_origin
        )

    state_fields = ("seqs", "moved", "entered", "left", "origins")
    initial = struct(
        *(array().cast("array<bigint>").alias(name) for name in state_fields)
    )
    ordered = sort_array(collect_list(struct("seq", "item", "start", "target", "room")))
    folded_df = (
        moves.groupBy("group")
        .agg(ordered.alias("moves"))
        .withColumn("end", aggregate("moves", initial, apply_move))
    )

    def build_decision(move: Column, origin: Column) -> Column:
        return struct(
            move.seq,
            move["item"],
            move.target,
            array_contains("end.seqs", move.seq),
            origin,
        )

    return folded_df.select(
        inline(zip_with("moves", "end.origins", build_decision))
    ).toDF(*_DECISION_COLUMNS)


def _improve(guess: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Run one pass and return the finalized moves, the pending moves with updated decisions, and the change count."""
    evaluated_df = materialize(_evaluate_moves(_with_origins(guess)))
    changes_df = evaluated_df.filter(col("accepted") != col("guessed"))
    joined_df = join_skewed(
        evaluated_df,
        changes_df.groupBy("group").agg(F.min("seq").alias("first_change")),
        ["group"],
    )
    is_pending = (col("seq") > col("first_change")).eqNullSafe(True)
    return (
        materialize(joined_df.filter(~is_pending).select(*_DECISION_COLUMNS)),
        joined_df.filter(is_pending),
        changes_df.count(),
    )


def _with_origins(moves: DataFrame) -> DataFrame:
    accepted_move = when(col("accepted"), struct("seq", "target"))
    history_df = add_running_aggregates(
        moves, ["item"], ["seq"], maxima={"origin": accepted_move}
    )
    return history_df.withColumn("origin", coalesce("origin.target", "start"))


def _evaluate_moves(guess: DataFrame) -> DataFrame:
    """Re-evaluate every move against the tentative departures, keeping the previous decision as `guessed`.

    A location's cumulative capacity is its initial `room` plus one per departure so far. Its shortfall is
    the number of requested arrivals in excess of that capacity. A move is rejected if and only if it raises
    the shortfall above its previous maximum.
    """
    arrivals_df = guess.withColumnRenamed("accepted", "guessed").withColumn(
        "leaves", lit(0)
    )
    departures_df = guess.filter("accepted").selectExpr(
        "seq", "origin AS target", "1 AS leaves"
    )
    counts = {"asked": 1 - col("leaves"), "left": col("leaves")}
    events_df = arrivals_df.unionByName(departures_df, allowMissingColumns=True)
    totals_df = add_running_aggregates(
        events_df, ["target"], ["seq", "leaves"], sums=counts
    ).filter("leaves = 0")
    shortfall_df = totals_df.selectExpr(
        *map("`{}`".format, arrivals_df.columns),
        "asked + 1 - greatest(room + left, 0) shortfall",
    )
    running_max_df = add_running_aggregates(
        shortfall_df, ["target"], ["seq"], maxima={"record": col("shortfall")}
    )
    has_capacity = expr(
        "target IS NOT NULL AND (room IS NULL OR shortfall <= greatest(record, 0))"
    )
    return running_max_df.withColumn("accepted", has_capacity).drop(
        "leaves", "shortfall", "record"
    )


def _propagate_state(resolved_df: DataFrame, pending_df: DataFrame) -> DataFrame:
    """Update `start` and `room` on the pending moves to reflect the resolved moves."""
    accepted_df = resolved_df.filter("accepted")
    positions_df = accepted_df.groupBy("item").agg(
        max_by("target", "seq").alias("position")
    )
    deltas_df = accepted_df.selectExpr(
        "stack(2, origin, 1, target, -1) AS (target, freed)"
    )
    net_freed_df = deltas_df.groupBy("target").agg(F.sum("freed").alias("freed"))
    updates = {
        "start": coalesce("position", "start"),
        "room": col("room") + zero_if_null("freed"),
    }
    return (
        join_skewed(
            join_skewed(pending_df, positions_df, ["item"]), net_freed_df, ["target"]
        )
        .withColumns(updates)
        .select(*_MOVE_COLUMNS)
    )
