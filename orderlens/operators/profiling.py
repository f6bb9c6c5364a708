"""Table profiling returned as tables: shape, null counts, column profile, preview, sample, drift of deliveries.

Each profile scans a table once: all per-column counts of a table are
computed in one aggregation, then turned into rows with literals taken from
the schema.
"""

from __future__ import annotations

import random
from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.schemas import MONEY_SUM


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_shape(named: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name, n_rows, n_columns, n_cells``."""
    frames = []
    for name, df in named.items():
        n_cols = len(df.columns)
        frames.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"),
                F.col("n_rows"),
                F.lit(n_cols).cast("bigint").alias("n_columns"),
                (F.col("n_rows") * F.lit(n_cols)).cast("bigint").alias("n_cells"),
            )
        )
    return _union(frames)


def null_counts(named: dict[str, DataFrame]) -> DataFrame:
    """One row per ``(table_name, column_name)`` with the number of null values."""
    frames = []
    for name, df in named.items():
        counts = df.agg(
            *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"c{i}") for i, c in enumerate(df.columns)]
        )
        frames.append(
            counts.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(
                                F.lit(name).alias("table_name"),
                                F.lit(c).alias("column_name"),
                                F.col(f"c{i}").alias("null_count"),
                            )
                            for i, c in enumerate(df.columns)
                        ]
                    )
                )
            )
        )
    return _union(frames)


def column_profile(named: dict[str, DataFrame]) -> DataFrame:
    """Position, type name and non-null count of every column of every table."""
    frames = []
    for name, df in named.items():
        fields = df.schema.fields
        counts = df.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
        frames.append(
            counts.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(
                                F.lit(name).alias("table_name"),
                                F.lit(i + 1).alias("ordinal"),
                                F.lit(f.name).alias("column_name"),
                                F.lit(f.dataType.simpleString()).alias("data_type"),
                                F.col(f"c{i}").alias("non_null_count"),
                            )
                            for i, f in enumerate(fields)
                        ]
                    )
                )
            )
        )
    return _union(frames)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` rows sorted by every column in schema order, nulls first.

    Plans as a top-k, so only ``n`` rows per partition move.
    """
    return df.orderBy(*[F.asc_nulls_first(F.col(f"`{c}`")) for c in df.columns]).limit(n)


#: Rows are counted by this many more bits of their draw at a time, until at most so many are left to choose from.
DRAW_BITS, FEW_ROWS = 16, 100_000


def sample_n(df: DataFrame, n: int, seed: int) -> DataFrame:
    """``min(n, rows)`` rows drawn uniformly without replacement, fixed by ``seed``.

    All rows have a place in the order of a hash of their values, and ``n`` places are drawn. Counts by the
    first bits of the hash tell which few rows the places fall among, so tasks send counts, and
    only those rows are shuffled. Exact copies have places of their own, and the draw depends neither on
    where the table lies nor on how it is partitioned. Meant for small ``n``.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    rows = df.select(F.struct(*columns).alias("row"), F.xxhash64(F.lit(seed), *columns).alias("draw"))
    groups, bits = {0: None}, 0
    while bits < 64:
        bits += DRAW_BITS
        group = F.shiftrightunsigned("draw", 64 - bits)
        near = rows if bits == DRAW_BITS else rows.where(F.shiftrightunsigned("draw", 64 - bits + DRAW_BITS).isin(list(groups)))
        counts = sorted(tuple(r) for r in near.groupBy(group.alias("group")).count().collect())
        if bits == DRAW_BITS:
            total = sum(count for _, count in counts)
            groups = {0: sorted(random.Random(seed).sample(range(total), min(n, total)))}
        groups = _places_by_group(groups, counts, bits)
        if sum(count for found, count in counts if found in groups) <= FEW_ROWS:
            break
    if not groups:
        return df.limit(0)
    places = F.create_map(*[x for group, own in groups.items() for x in (F.lit(group).cast("bigint"), F.lit(own).cast("array<bigint>"))])
    own_group = F.shiftrightunsigned("draw", 64 - bits) if bits < 64 else F.col("draw")
    copies = rows.where(own_group.isin(list(groups))).groupBy(own_group.alias("group"), "draw", "row").count()
    upto = F.sum("count").over(Window.partitionBy("group").orderBy("draw", "row"))
    chosen = F.filter(places[F.col("group")], lambda place: (place >= F.col("upto") - F.col("count")) & (place < F.col("upto")))
    return copies.withColumn("upto", upto).select("row", F.explode(chosen)).select("row.*")


def _places_by_group(places: dict[int, list[int]], counts: list[tuple[int, int]], bits: int) -> dict[int, list[int]]:
    """Places within groups, given those within the groups that the counted ones are parts of."""
    found: dict[int, list[int]] = {}
    before: dict[int, int] = {}
    for group, count in counts:
        outer = (group % (1 << 64)) >> DRAW_BITS
        start = before.get(outer, 0)
        before[outer] = start + count
        own = places[outer]
        inside = own[bisect_left(own, start) : bisect_left(own, start + count)]
        if inside:
            found[group] = [place - start for place in inside]
    return found


#: Values that stand for a day's deliveries, evenly spread over their ranks.
PROFILE_POINTS = 100
PROFILED_COLUMNS = ["sku_count", "total_amount"]


def delivery_profiles(lines: DataFrame) -> DataFrame:
    """``received_date, column_name, non_nulls, nulls, median, points``: each UTC day's received values in a small summary.

    The values are summarized by mergeable sketches, so a day of any size is one row a column.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))
    ranks = F.array(*[F.lit((i + 0.5) / PROFILE_POINTS) for i in range(PROFILE_POINTS)])
    measures = []
    for name in PROFILED_COLUMNS:
        value = F.col(name).cast(MONEY_SUM)
        measures.append(F.struct(
            F.lit(name).alias("column_name"), F.count(name).alias("non_nulls"), F.count_if(F.col(name).isNull()).alias("nulls"),
            F.percentile_approx(value, 0.5, 10_000).alias("median"), F.percentile_approx(value.cast("double"), ranks, 10_000).alias("points"),
        ))
    return lines.groupBy(day.alias("received_date")).agg(F.array(*measures).alias("_measures")).select("received_date", F.inline("_measures"))


def delivery_drift(profiles: DataFrame, days: int = 30) -> DataFrame:
    """How far each day's values lie from those of the ``days`` before, from stored ``delivery_profiles`` alone.

    ``shift`` is the largest difference between the shares of values at or below any number; it is null
    where either side has no values, and exact to about 1 / ``PROFILE_POINTS``.
    """
    before = profiles.where("non_nulls > 0").select(
        F.col("column_name").alias("_column"), F.col("non_nulls").alias("_n"), F.col("points").alias("_points"),
        F.explode(F.sequence(F.date_add("received_date", 1), F.date_add("received_date", days))).alias("_day"),
    )
    earlier = before.groupBy("_column", "_day").agg(F.collect_list(F.struct("_n", "_points")).alias("earlier"))  # at most ``days`` summaries

    @F.pandas_udf("double")
    def shift(points: pd.Series, earlier: pd.Series) -> pd.Series:
        found = []
        for own, others in zip(points, earlier):
            if own is None or others is None or not len(own) or not len(others):
                found.append(None)
                continue
            values = np.concatenate([x["_points"] for x in others])
            weights = np.concatenate([np.full(len(x["_points"]), x["_n"] / len(x["_points"])) for x in others])
            order = np.argsort(values, kind="stable")
            values, below = values[order], np.append(0, np.cumsum(weights[order]) / weights.sum())
            own = np.sort(own)
            at = np.union1d(own, values)
            found.append(float(np.abs(np.searchsorted(own, at, "right") / len(own) - below[np.searchsorted(values, at, "right")]).max()))
        return pd.Series(found, dtype="float64")

    same = (F.col("column_name") == F.col("_column")) & (F.col("received_date") == F.col("_day"))
    return profiles.join(earlier, same, "left").select(
        "received_date", "column_name", "non_nulls", "nulls", F.col("median").cast(MONEY_SUM).alias("median"), shift("points", "earlier").alias("shift")
    )


TABLE_SHAPE_SQL = """
SELECT 'customer_records' AS table_name, COUNT(*) AS n_rows, 6 AS n_columns, COUNT(*) * 6 AS n_cells FROM customer_records
UNION ALL SELECT 'order_lines', COUNT(*), 8, COUNT(*) * 8 FROM order_lines
UNION ALL SELECT 'order_feed_files', COUNT(*), 3, COUNT(*) * 3 FROM order_feed_files
UNION ALL SELECT 'customer_csv_files', COUNT(*), 3, COUNT(*) * 3 FROM customer_csv_files"""

PREVIEW_ROWS_SQL = """
SELECT * FROM order_lines
ORDER BY order_id NULLS FIRST, mobile_number NULLS FIRST, order_date_time NULLS FIRST,
         sku_id NULLS FIRST, sku_count NULLS FIRST, total_amount NULLS FIRST,
         source_file NULLS FIRST, received_at NULLS FIRST
LIMIT 10"""

# Columns and engine type names of the four input tables, as stored.
INPUT_COLUMNS = {
    "customer_records": [
        ("customer_id", "string"), ("customer_name", "string"), ("mobile_number", "bigint"),
        ("region", "string"), ("source_file", "string"), ("loaded_at", "timestamp"),
    ],
    "order_lines": [
        ("order_id", "string"), ("mobile_number", "bigint"), ("order_date_time", "timestamp_ntz"),
        ("sku_id", "string"), ("sku_count", "bigint"), ("total_amount", "decimal(18,2)"),
        ("source_file", "string"), ("received_at", "timestamp"),
    ],
    "order_feed_files": [("file_path", "string"), ("received_at", "timestamp"), ("content", "string")],
    "customer_csv_files": [("file_path", "string"), ("received_at", "timestamp"), ("content", "string")],
}

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count FROM {t}"
    for t, cols in INPUT_COLUMNS.items()
    for c, _ in cols
)

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {i + 1} AS ordinal, '{c}' AS column_name, '{ty}' AS data_type, "
    f"COUNT(\"{c}\") AS non_null_count FROM {t}"
    for t, cols in INPUT_COLUMNS.items()
    for i, (c, ty) in enumerate(cols)
)
