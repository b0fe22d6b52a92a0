"""Running values per key that stay balanced when one key holds a large share of rows.

A window over all rows of a key puts them into one task, so a single busy
account can stall a whole job.  Here the rows of a key are cut into blocks that
follow each other in its order, such as its UTC days.  Windows run within a
block; what a row takes over from earlier blocks comes from a small table with
one row per key and block.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# How a running value is made: over the rows of a block, over the totals of
# blocks, and from both (what earlier blocks bring, what the own block has).
_RULES = {
    "sum": (F.sum, lambda old, new: F.coalesce(old, F.lit(0)) + F.coalesce(new, F.lit(0))),
    "max": (F.max, F.greatest),
    "xor": (F.bit_xor, lambda old, new: F.coalesce(old, F.lit(0)).bitwiseXOR(F.coalesce(new, F.lit(0)))),
}


def running(df: DataFrame, keys: list[str], block: Column, order: list[str],
            values: dict[str, tuple[str, Column]]) -> DataFrame:
    """Add running values to each row, over the rows of its ``keys`` up to itself.

    ``values`` maps a new column to (how, column).  ``how`` is ``sum``, ``max``
    or ``xor``, or ``previous`` for the value in the row before (null at the
    first).  Rows are ordered by ``order``, ascending with nulls first; rows
    that tie should be equal.  ``block`` must never fall along that order.
    """
    rows = df.withColumns({"_block": block, **{f"_v_{name}": c for name, (_, c) in values.items()}})
    own = Window.partitionBy(*keys, "_block").orderBy(*order)
    earlier = Window.partitionBy(*[f"_k_{k}" for k in keys]).orderBy("_k_block")
    upto, before = own.rowsBetween(Window.unboundedPreceding, 0), earlier.rowsBetween(Window.unboundedPreceding, -1)
    totals, carried, local, merged = [], {}, {"_first": F.row_number().over(own) == 1}, {}
    for name, (how, _) in values.items():
        v, c = f"_v_{name}", f"_c_{name}"
        if how == "previous":
            totals.append(F.max_by(v, F.struct(*order)).alias(c))
            carried[c] = F.lag(c).over(earlier)
            local[v] = F.lag(v).over(own)
            merged[name] = F.when(F.col("_first"), F.col(c)).otherwise(F.col(v))
        else:
            over, merge = _RULES[how]
            totals.append(over(v).alias(c))
            carried[c] = over(c).over(before)
            local[v] = over(v).over(upto)
            merged[name] = merge(F.col(c), F.col(v))
    blocks = rows.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_block").alias("_k_block")).agg(*totals)
    blocks = blocks.withColumns(carried)
    same = reduce(Column.__and__, [F.col(a).eqNullSafe(F.col(b)) for a, b in
                                   [("_block", "_k_block"), *((k, f"_k_{k}") for k in keys)]])
    return rows.withColumns(local).join(blocks, same).select(*df.columns, *[c.alias(name) for name, c in merged.items()])


def ordered_scan(df: DataFrame, keys: list[str], order: list[str], block: Column, sum_col: str | None = None,
                 prev_col: str | None = None, reset_flag: str | None = None) -> DataFrame:
    """Number the rows of each key in order, with the usual running values.

    * ``seq_n``     -- 1-based position within the key;
    * ``seq_sum``   -- sum of ``sum_col`` up to and including the row;
    * ``seq_prev``  -- ``prev_col`` of the previous row of the key, null first;
    * ``seq_since`` -- 1 + number of earlier rows since the last earlier row
      whose ``reset_flag`` is true (or since the key's first row).

    Only the columns asked for are added.  ``block`` is as in :func:`running`.
    """
    values = {"seq_n": ("sum", F.lit(1).cast("long"))}
    if sum_col:
        values["seq_sum"] = ("sum", F.col(sum_col))
    if prev_col:
        values["seq_prev"] = ("previous", F.col(prev_col))
    if reset_flag:
        values["_flag_before"] = ("previous", F.coalesce(reset_flag, F.lit(False)))
    out = running(df, keys, block, order, values)
    if not reset_flag:
        return out
    # The row after a flagged one starts anew; ties are ordered by their number from here on.
    start = F.when(F.coalesce("_flag_before", F.lit(True)), F.col("seq_n"))
    out = running(out, keys, block, [*order, "seq_n"], {"_start": ("max", start)})
    return out.withColumn("seq_since", F.col("seq_n") - F.col("_start") + 1).drop("_flag_before", "_start")
