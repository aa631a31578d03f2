"""Mix sources to target weights by Poisson replication.

Each source gets the mean repetition rate that brings it to its share of the target size. Every
document is then repeated as often as a Poisson distribution with that mean says: a hash of
its id and a seed is a uniform number, and the inverse of the distribution turns it into a
count. The copies are dealt over all partitions and ordered by another hash, which shuffles
the whole corpus. The same seed gives the same mixture on any cluster.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.session import bounded_broadcast, store


# A larger rate is drawn as the sum of several smaller ones, which has the same distribution.
MOST_PER_DRAW = 64


def _uniform(*parts) -> Column:
    """A number in (0, 1) from a hash of the parts."""
    return (F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def _thresholds(rate: Column) -> Column:
    """Cumulative probabilities P(count <= 0), P(count <= 1), ... until they reach 1.

    Terms are built in logarithms, so that none underflows.
    """
    most = F.ceil(rate + 12 * F.sqrt(rate) + 25).cast("int")
    start = F.struct(F.array().cast("array<double>").alias("sums"), (-rate).alias("log"), F.lit(0.0).alias("sum"))

    def add(state: Column, k: Column) -> Column:
        log = F.when(k == 0, -rate).otherwise(state["log"] + F.log(rate) - F.log(k.cast("double")))
        total = F.least(F.lit(1.0), state["sum"] + F.exp(log))
        return F.struct(F.concat(state["sums"], F.array(total)).alias("sums"), log.alias("log"), total.alias("sum"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(0), most), start, add, lambda s: s["sums"])).otherwise(F.array(F.lit(1.0)))


def repetition_rates(docs: DataFrame, source_col: str, text_col: str, weights: dict | None, exponent: float, epochs: float) -> DataFrame:
    """Per source (null is one as well) its mean repetition rate and thresholds.

    A source's size is its number of characters plus one per document. ``weights`` gives
    target shares by source; without it they are the sizes to the power ``exponent``. Shares
    are scaled to sum to 1 and the mixture to ``epochs`` times the size of the input. A
    source that ``weights`` does not name, or gives 0, is left out.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(F.coalesce(F.length(text_col), F.lit(0)).cast("double") + 1).alias("size"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("size", F.lit(exponent)))
    else:
        if any(not math.isfinite(w) or w < 0 for w in weights.values()):
            raise ValueError("weights must be finite and not negative")
        given = docs.sparkSession.createDataFrame([(k, float(w)) for k, w in weights.items()], f"source {docs.schema[source_col].dataType.simpleString()}, weight double")
        weighed = sizes.join(F.broadcast(given), sizes["source"].eqNullSafe(given["source"]), "left").select(sizes["*"], F.coalesce("weight", F.lit(0.0)).alias("weight"))
    weighed = store(weighed, "source-weights")
    size, weight = weighed.agg(F.sum("size"), F.sum("weight")).first()
    rate = F.col("weight") / F.lit(weight or 1.0) * F.lit((size or 0.0) * epochs) / F.col("size")
    draws = F.greatest(F.lit(1), F.ceil(F.col("rate") / MOST_PER_DRAW)).cast("int")
    return weighed.select("source", rate.alias("rate")).withColumn("draws", draws).withColumn("thresholds", _thresholds(F.col("rate") / F.col("draws")))


def mix_sources(docs: DataFrame, weights: dict | None = None, exponent: float = 0.7, epochs: float = 1.0, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Repeat documents so that sources reach their target shares, in a globally random order.

    Returns the columns of ``docs``, each row as often as its draw says, maybe never. Draws
    depend on the id and the seed; rows that share an id share the draw, and rows without one
    are told apart by their text. An empty table stays empty. See :func:`repetition_rates`
    for weights.
    """
    rates = store(repetition_rates(docs, source_col, text_col, weights, exponent, epochs), "repetition-rates")
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"), F.xxhash64(id_col).alias("hash"), F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).alias("nameless"))
    drawn = rows.join(bounded_broadcast(rates), rows["source"].eqNullSafe(rates["source"]))
    one = lambda k: F.size(F.filter("thresholds", lambda p: p < _uniform("hash", "nameless", k, F.lit(seed))))
    count = F.aggregate(F.sequence(F.lit(1), "draws"), F.lit(0), lambda total, k: total + one(k))
    copies = drawn.select("row", "hash", "nameless", count.alias("copies")).where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"), "hash", "nameless")
    place = copies.select("row", F.xxhash64("hash", "nameless", "copy", F.lit(seed + 1)).alias("place"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return place.repartition(parts, "place").sortWithinPartitions("place").select("row.*")
