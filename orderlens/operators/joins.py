"""Equi-joins on the mobile number that stay balanced when one key is hot.

One corporate mobile can hold a large share of all orders. A plain shuffle
join sends every row of that key to one task. ``split_skew_join`` finds the
hot keys from a sample, joins the cold keys normally, and spreads each hot
key over ``salt_buckets`` tasks: the left rows of a hot key are split by a
hash of their contents, and the (few) right rows of that key are copied to
every bucket. Which keys count as hot affects only speed, never the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RIGHT_KEY = "_right_key"
_SALT = "_salt"


def sample_hot_keys(
    df: DataFrame,
    key: str,
    sample_fraction: float = 0.01,
    hot_share: float = 0.001,
    seed: int = 17,
    min_sampled: int = 50,
) -> list:
    """Keys holding at least ``hot_share`` of a sample of ``df``.

    A key must also occur ``min_sampled`` times in the sample, so small
    inputs, where no key can overload a task, report none. At most
    ``1 / hot_share`` keys can pass, so the list brought to the driver has a
    fixed bound whatever the data size. Sampling the raw rows a derived
    table comes from (order lines for order headers) finds the same keys
    without computing the derived table.
    """
    sample = df.select(key).sample(withReplacement=False, fraction=sample_fraction, seed=seed)
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    sampled = sample.count()
    if sampled == 0:
        return []
    threshold = max(min_sampled, int(sampled * hot_share) + 1)
    bound = int(1 / hot_share)
    rows = counts.where(F.col("n") >= threshold).orderBy(F.desc("n")).limit(bound).collect()
    return [r[key] for r in rows]


def _hot_predicate(col: Column, hot: list) -> Column:
    values = [v for v in hot if v is not None]
    pred = col.isin(values) if values else F.lit(False)
    if any(v is None for v in hot):
        pred = pred | col.isNull()
    # A null key outside the list must read as "not hot", never as null.
    return F.coalesce(pred, F.lit(False))


def split_skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    null_safe: bool = False,
    salt_buckets: int = 32,
    hot_keys: list | None = None,
) -> DataFrame:
    """Join ``left`` to ``right`` on ``key`` equality (``inner`` or ``left``).

    With ``null_safe`` a null key matches every null key of the other side.
    The output has ``left``'s columns followed by ``right``'s columns other
    than ``key``; ``key`` holds the left value.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    right = right.withColumnRenamed(key, _RIGHT_KEY)
    right_cols = [c for c in right.columns if c != _RIGHT_KEY]

    def cond(extra: list[Column] | None = None) -> Column:
        lk, rk = F.col(key), F.col(_RIGHT_KEY)
        c = lk.eqNullSafe(rk) if null_safe else lk == rk
        for e in extra or []:
            c = c & e
        return c

    if not null_safe:
        right = right.where(F.col(_RIGHT_KEY).isNotNull())
    if hot_keys is None:
        hot_keys = sample_hot_keys(left, key)
    if not null_safe:
        hot_keys = [k for k in hot_keys if k is not None]
    out_cols = [F.col(c) for c in left.columns] + [F.col(c) for c in right_cols]

    if not hot_keys:
        return left.join(right, cond(), how).select(*out_cols)

    left_hot = _hot_predicate(F.col(key), hot_keys)
    right_hot = _hot_predicate(F.col(_RIGHT_KEY), hot_keys)
    cold = left.where(~left_hot).join(right.where(~right_hot), cond(), how).select(*out_cols)

    # Deterministic salt: a retried task recomputes the same buckets.
    salted_left = left.where(left_hot).withColumn(
        _SALT, F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(salt_buckets))
    )
    copied_right = (
        right.where(right_hot)
        .withColumn(f"{_SALT}_r", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    )
    hot = salted_left.join(
        copied_right, cond([F.col(_SALT) == F.col(f"{_SALT}_r")]), how
    ).select(*out_cols)
    return cold.unionByName(hot)


def split_skew_membership(
    left: DataFrame,
    right_keys: DataFrame,
    key: str,
    how: str = "left_anti",
    hot_keys: list | None = None,
) -> DataFrame:
    """Semi or anti join of ``left`` against the non-null ``key`` values of ``right_keys``.

    Rows of hot left keys are decided by a literal membership test against
    the hot keys present on the right (a list no longer than the hot list),
    so they never pile into one join task. Null left keys never match.
    """
    if how not in ("left_anti", "left_semi"):
        raise ValueError(f"unsupported join type {how!r}")
    right = right_keys.select(key).where(F.col(key).isNotNull())
    if hot_keys is None:
        hot_keys = sample_hot_keys(left, key)
    hot_keys = [k for k in hot_keys if k is not None]
    if not hot_keys:
        return left.join(right, key, how).select(*left.columns)
    present = [r[0] for r in right.where(F.col(key).isin(hot_keys)).distinct().collect()]
    is_hot = _hot_predicate(F.col(key), hot_keys)
    is_present = _hot_predicate(F.col(key), present)
    cold = left.where(~is_hot).join(right.where(~is_hot), key, how).select(*left.columns)
    hot_rows = left.where(is_hot & (~is_present if how == "left_anti" else is_present))
    return cold.unionByName(hot_rows)
