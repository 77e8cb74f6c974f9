"""Random numbers that are functions of a seed and a key.

A retried task, another partitioning and a repeated row all see the same number, which `rand()`
does not guarantee. Catalyst may also push a filter on such a number below a shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(seed: int, *key: str | Column) -> Column:
    """A number in [0, 1), independent between keys and between seeds."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) / float(2**53)


def portable_uniform(seed: int, key: str) -> Column:
    """A slower `uniform` that any tool can reproduce: 52 bits of the MD5 of '<seed>:<key>'."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint") / float(2**52)


def poisson_quantile(chance: str, mean: str) -> Column:
    """The smallest k with chance < P(X <= k), X being Poisson; a draw if `chance` is uniform.

    0 and 1, the usual outcomes, are decided at once. Higher counts walk up the distribution in
    logarithms, so that a mean in the thousands does not underflow.
    """
    return F.expr(f"""CASE
            WHEN {chance} < exp(-{mean}) THEN 0
            WHEN {chance} < exp(-{mean}) * (1 + {mean}) THEN 1
            ELSE aggregate(
                sequence(1, ceil({mean} + 10 * sqrt({mean}) + 10)),
                struct(0L AS count, -{mean} AS log_mass, exp(-{mean}) AS below),
                (walk, k) -> struct(
                    IF({chance} >= walk.below, k, walk.count) AS count,
                    walk.log_mass + ln({mean} / k) AS log_mass,
                    walk.below + exp(walk.log_mass) * {mean} / k AS below
                )
            ).count
        END""")


def collect_sampled_ids(
    key: str = "partition_id", distinct_rows: bool = False
) -> Column:
    """Aggregate: the key of every draw of a sample, ascending. It is as long as the sample.

    With `distinct_rows`, a row that stands in the sample several times counts once.
    """
    collect = F.collect_set if distinct_rows else F.collect_list
    repeats = F.array_repeat(key, F.col("draws").cast("int"))
    return F.sort_array(F.flatten(collect(repeats))).alias("drawn")
