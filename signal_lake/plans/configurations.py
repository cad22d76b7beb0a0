"""Which run configurations are worth using: those that no other beats."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_unbeaten() -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function that keeps the rows no other row matches or undercuts in gateways, webhooks and time alike.

    It is made here, inside a function, so that Spark sends its code to the
    workers and they need no copy of this package.
    """

    def unbeaten(found: pd.DataFrame) -> pd.DataFrame:
        # In order of gateways, then webhooks, only earlier rows can beat a row. The
        # two lists hold the best so far: the more webhooks, the less time.
        found = found.sort_values(["gateway_replicas", "webhook_replicas"], ignore_index=True)
        webhooks, times, kept = [], [], []
        for row, (count, ms) in enumerate(zip(found["webhook_replicas"].tolist(), found["best_ms"].tolist())):
            end = bisect_right(webhooks, count)
            if end and times[end - 1] <= ms:
                continue
            kept.append(row)
            start = end - 1 if end and webhooks[end - 1] == count else end
            while end < len(times) and times[end] >= ms:
                end += 1
            webhooks[start:end], times[start:end] = [count], [ms]
        return found.iloc[kept]

    return unbeaten


def best_run_configs(df: DataFrame, splits: int = 64) -> DataFrame:
    """For each pod count, the successful configurations that no other beats on replicas and speed.

    One configuration beats another of the same pod count if it needs no more
    gateways, no more webhooks and no more time, and less of at least one. A
    pod count's configurations are dealt over ``splits`` tasks, which drop what is
    beaten among their own; only the rest meet in one task. Repeated runs count.
    """
    counts = ["pods_requested", "gateway_replicas", "webhook_replicas"]
    runs = df.where("signal_type = 'experiment_result' and injection_rate >= 99 and not isnan(injection_rate)")
    for column in [*counts, "elapsed_ms"]:
        runs = runs.where(F.col(column) > 0)
    tried = runs.groupBy(*counts).agg(F.min("elapsed_ms").alias("best_ms"), F.count(F.lit(1)).alias("runs"))
    dealt = tried.withColumn("split", F.pmod(F.xxhash64(*counts), F.lit(splits)))
    local = dealt.groupBy("pods_requested", "split").applyInPandas(keep_unbeaten(), dealt.schema)
    return local.drop("split").groupBy("pods_requested").applyInPandas(keep_unbeaten(), tried.schema)
