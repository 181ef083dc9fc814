"""Sequential admission control for requests that consume an account balance or a limited number of slots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    get,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from opsmart.operators.folds import BLOCK_ROWS, Fold, fold_in_order
from opsmart.operators.joins import join_skewed
from opsmart.operators.ranking import top_n_per_group

_RUNNING_BALANCE = "decimal(26,2)"
_ALWAYS_FREE = -(2**63)
_NEVER_FREE = 2**63 - 1


def debit_in_order(
    requests_df: DataFrame, account_col: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Debit each request's `charge` from its account's `balance` in `seq` order, if funds are sufficient.

    Every input row carries its account's starting balance. A negative charge is a refund, and nothing is
    debited if either value is null. In the result, `paid` flags successful debits and `balance` is the
    balance immediately after the request.
    """
    balance = col("balance")
    policy = _BalancePolicy()
    requests_df = requests_df.withColumn("balance", _cast_balance(balance))
    return fold_in_order(
        requests_df, account_col, "seq", "balance", policy, block_rows
    ).withColumns(
        {
            "paid": (balance >= col("charge")).eqNullSafe(True),
            "balance": policy.step(balance, struct("charge")),
        }
    )


def allocate_slots_in_order(
    requests_df: DataFrame,
    occupied_df: DataFrame,
    owner_col: str,
    num_slots: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Allocate one of the owner's `num_slots` slots to each request in `seq` order, if one is available.

    `occupied_df` has one row per slot initially in use, and may exceed `num_slots` for an owner. In both
    inputs, `until` is the `seq` after which the slot is released, or null if it is never released. The
    result adds an `admitted` flag. Requests with a null owner are always admitted.
    """
    if num_slots < 1:
        raise ValueError("An owner needs at least one slot.")
    # If an owner is over capacity, only the latest `num_slots` release times matter.
    releases_df = occupied_df.select(
        owner_col, coalesce("until", lit(_NEVER_FREE)).alias("until")
    )
    slots_df = top_n_per_group(releases_df, [owner_col], [desc("until")], num_slots)
    slots_df = slots_df.groupBy(owner_col).agg(
        collect_list("until").alias("free_after")
    )
    padded = concat(
        array_repeat(lit(_ALWAYS_FREE), num_slots), coalesce("free_after", array())
    )
    initial_state = F.slice(sort_array(padded), -num_slots, num_slots).cast(
        "array<bigint>"
    )
    pending_df = join_skewed(requests_df, slots_df, [owner_col]).withColumn(
        "free_after", initial_state
    )
    folded_df = fold_in_order(
        pending_df, owner_col, "seq", "free_after", _SlotPolicy(), block_rows
    )
    return folded_df.withColumn("admitted", col("free_after")[0] < col("seq")).drop(
        "free_after"
    )


class _BalancePolicy(Fold):
    """Fold over an account balance. A block's net debit is the same for any opening balance in `[low, high)`."""

    reads = ("charge",)

    def step(self, state: Column, request: Column) -> Column:
        return when(
            state >= request.charge, _cast_balance(state - request.charge)
        ).otherwise(state)

    def attempt(self, opening: Column, requests: Column) -> Column:
        def narrow_bounds(acc: Column, request: Column) -> Column:
            min_opening = _cast_balance(opening - acc.closing + request.charge)
            is_paid = acc.closing >= request.charge
            return struct(
                self.step(acc.closing, request).alias("closing"),
                greatest(acc.low, when(is_paid, min_opening)).alias("low"),
                least(acc.high, when(~is_paid, min_opening)).alias("high"),
            )

        unbounded = _cast_balance(lit(None))
        initial = struct(
            opening.alias("closing"), unbounded.alias("low"), unbounded.alias("high")
        )
        return aggregate(
            requests,
            initial.cast(
                f"struct<closing:{_RUNNING_BALANCE},low:{_RUNNING_BALANCE},high:{_RUNNING_BALANCE}>"
            ),
            narrow_bounds,
            lambda acc: acc.withField("opening", opening).withField(
                "refunds", array_min(requests.charge) < 0
            ),
        )

    def holds(self, opening: Column, summary: Column) -> Column:
        return ~((opening < summary.low) | (opening >= summary.high)).eqNullSafe(True)

    def leap(self, opening: Column, summary: Column) -> Column:
        """Return the block's closing balance, or an estimate if `summary` is not valid for `opening`.

        A block that runs out of funds between refunds tends to close at the same balance regardless of its
        opening balance, so its previous closing balance is reused.

        If the block debited more than `opening` covers, the estimate is deliberately low. A summary computed
        from an underestimate stays valid for the true balance unless that balance covers a large charge,
        which then consumes much of it.
        """
        return _cast_balance(
            when(
                self.holds(opening, summary),
                opening - summary.opening + summary.closing,
            )
            .when(summary.refunds & summary.high.isNotNull(), summary.closing)
            .when(opening < summary.low, least(opening, _cast_balance(summary.low / 2)))
            .otherwise(opening)
        )


class _SlotPolicy(Fold):
    """Fold over slot release times, sorted in ascending order.

    Within a block, slots released before the first request are interchangeable, and slots still occupied
    at the last request pass through unchanged.
    """

    reads = ("until",)

    def step(self, state: Column, request: Column) -> Column:
        allocated = concat(
            F.slice(state, 2, size(state)),
            array(coalesce(request.until, lit(_NEVER_FREE))),
        )
        return when(get(state, 0) < request.seq, sort_array(allocated)).otherwise(state)

    def attempt(self, opening: Column, requests: Column) -> Column:
        seq_range = struct(
            requests[0].seq.alias("first"), element_at(requests, -1).seq.alias("last")
        )
        usable = self._usable(opening, seq_range)
        return seq_range.withField("usable", usable).withField(
            "closing", aggregate(requests, usable, self.step)
        )

    def holds(self, opening: Column, summary: Column) -> Column:
        return (opening[0] >= summary.last) | (
            self._usable(opening, summary) == summary.usable
        )

    def leap(self, opening: Column, summary: Column) -> Column:
        usable_count = size(self._usable(opening, summary))
        reused = F.slice(concat(summary.closing, opening), 1, usable_count)
        return sort_array(
            concat(reused, F.slice(opening, usable_count + 1, size(opening)))
        )

    def _usable(self, state: Column, seq_range: Column) -> Column:
        released = F.filter(state, lambda until: until < seq_range.last)
        normalized = transform(
            released,
            lambda until: when(until < seq_range.first, _ALWAYS_FREE).otherwise(until),
        )
        return normalized.cast("array<bigint>")


def _cast_balance(amount: Column) -> Column:
    return amount.cast(_RUNNING_BALANCE)
