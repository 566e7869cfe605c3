"""Categories that postings are filed under together."""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.config import stored


def category_sets(bridge: DataFrame, dimension: DataFrame, least_share: float = 0.001) -> DataFrame:
    """Every set of two or more categories that at least ``least_share`` of the postings have.

    Returns ``category_ids`` in order with their ``category_names``, the number ``n`` of postings
    with the whole set, its ``share`` of all postings with categories, and ``lift``: how many times
    more frequent it is than if categories were chosen independently.
    """
    own = F.array_sort(F.collect_set("category_id"))
    baskets = stored(bridge.where("job_id is not null").groupBy("job_id").agg(own.alias("items")).select("items"))
    total = baskets.count()
    # Half a posting below the least count, so that rounding can't leave out a set that just has it.
    least = (Decimal(str(least_share)) * total).to_integral_value(ROUND_CEILING)
    model = FPGrowth(minSupport=max(0.0, (float(least) - 0.5) / max(total, 1)), minConfidence=1.0).fit(baskets)
    sets = stored(model.freqItemsets.select(F.array_sort("items").alias("category_ids"), F.col("freq").alias("n")))

    single = sets.where(F.size("category_ids") == 1).select(F.col("category_ids")[0].alias("category_id"), (F.col("n") / total).alias("own_share"))
    names = dimension.groupBy("category_id").agg(F.min("category_name").alias("name"))
    known = single.join(names, "category_id")
    members = sets.where(F.size("category_ids") > 1).select("*", F.explode("category_ids").alias("category_id"))
    named = members.join(known, "category_id").groupBy("category_ids", "n")
    by_id = F.array_sort(F.collect_list(F.struct("category_id", "name", "own_share")))
    share = F.col("n") / total
    chance = F.aggregate("members.own_share", F.lit(1.0), lambda product, own: product * own)
    return named.agg(by_id.alias("members")).select(
        "category_ids", F.col("members.name").alias("category_names"), "n", share.alias("share"), (share / chance).alias("lift")
    )
