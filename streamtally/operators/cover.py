"""Choose keys that together cover many values, the best addition first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.session import ensure_checkpoint_dir


def greedy_cover(links: DataFrame, key: str, value: str, picks: int) -> list[tuple[str, int]]:
    """Up to ``picks`` keys with the number of new values each adds; ties go to the smallest key.

    ``links`` holds distinct (key, value) pairs. A key never adds more values
    than it has, so only keys with at least as many values as the best addition
    can win. Values are grouped by the set of those keys they belong to, which
    leaves one small row per set to recount after each pick. When additions get
    smaller than the keys looked at so far, smaller keys are let in.
    """
    ensure_checkpoint_dir(links.sparkSession)
    sizes = links.groupBy(key).agg(F.count(F.lit(1)).alias("_size")).checkpoint()
    floor = sizes.agg(F.max("_size")).first()[0] or 0
    chosen: list[tuple[str, int]] = []
    groups = None
    while len(chosen) < picks and floor:
        taken = F.array(*[F.lit(k) for k, _ in chosen]).cast(f"array<{links.schema[key].dataType.simpleString()}>")
        if groups is None:
            floor = max(1, floor // 4)
            groups = (links.join(sizes.filter(F.col("_size") >= floor), key, "left_semi")
                      .groupBy(value).agg(F.sort_array(F.collect_list(key)).alias("_keys"))
                      .filter(~F.arrays_overlap("_keys", taken))
                      .groupBy("_keys").agg(F.count(F.lit(1)).alias("_values")).checkpoint())
        best = (groups.filter(~F.arrays_overlap("_keys", taken)).select(F.explode("_keys").alias(key), "_values")
                .groupBy(key).agg(F.sum("_values").alias("_added")).orderBy(F.desc("_added"), key).first())
        added = best["_added"] if best else 0
        if added >= floor:
            chosen.append((best[key], added))
        elif floor == 1:
            break
        else:
            groups = None  # smaller keys may add as much
    return chosen
