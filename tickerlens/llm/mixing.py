"""Mix document sources to token targets by entropy balancing.

Every document gets a rate between 0 and 2, the number of times the mix reads
it. Of all rates that meet a source's target, the ones closest to one reading
each (in relative entropy) tilt exponentially with the document's size. The
tilt is the dual's only unknown per source and Newton's method finds it. Sources
are solved side by side, each from the counts of its documents by size, so no
task sees a source's documents. The rates are then rounded into whole copies.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.llm.numbering import numbered
from tickerlens.llm.tables import read, stored
from tickerlens.operators.shipping import ship_package

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 2


def source_targets(sources: DataFrame, weights: Sequence[float], share: float) -> DataFrame:
    """Add each source's target: its part, by weight, of ``share`` times all words, at most twice its own size.

    ``sources`` has one row for each source, with source and source_size. The
    weights repeat over the sources in code point order, null last. What a full
    source can't take goes to the others by weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    weighed = stored(sources.withColumn("weight", weight), "sources")
    cap = F.col("source_size") * MOST_COPIES
    budget = share * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    level, before = 0.0, None
    while level != before:
        full = F.col("weight") * level >= cap
        taken, open_weight = weighed.agg(F.sum(F.when(full, cap).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        if not open_weight:
            break
        before, level = level, max(level, (budget - taken) / open_weight)
    return weighed.select("source", "source_size", F.least(F.col("weight") * level, cap.cast("double")).alias("target"))


def tilted_rates(size: np.ndarray, count: np.ndarray, target: float) -> np.ndarray:
    """Rates between 0 and MOST_COPIES by document size whose words add up to ``target``."""
    words = (size * count).sum()
    if target >= MOST_COPIES * words:
        return np.full(len(size), float(MOST_COPIES))
    x = size / max(words / count.sum(), 1e-9)
    rates = lambda tilt: MOST_COPIES / (1 + np.exp(np.clip(-tilt * x, -700, 700)))
    low, high, tilt = -1.0, 1.0, 0.0
    while (size * count * rates(low)).sum() > target and low > -1e12:
        low *= 4
    while (size * count * rates(high)).sum() < target and high < 1e12:
        high *= 4
    for _ in range(200):
        rate = rates(tilt)
        over = (size * count * rate).sum() - target
        if abs(over) <= 1e-9 * words:
            break
        low, high = (low, tilt) if over > 0 else (tilt, high)
        slope = (size * count * x * rate * (1 - rate / MOST_COPIES)).sum()
        step = tilt - over / slope if slope > 0 else np.inf
        tilt = step if low < step < high else (low + high) / 2
    return rates(tilt)


def rounded_copies(source: pd.DataFrame) -> pd.DataFrame:
    """For each document size of a source: copies of every document, how many get one more, and a part copy.

    Rates are rounded along the sizes, so that what one size gains the next
    gives back. One document's last copy is cut or extended to meet the target.
    """
    source = source.sort_values("size", ignore_index=True)
    size, count, target = source["size"].to_numpy(float), source["n"].to_numpy(), float(source["target"].iloc[0])
    rate = tilted_rates(size, count, target)
    copies = np.diff(np.floor(np.concatenate([[0.0], np.cumsum(rate * count)]) + 0.5 + 1e-9)).astype(np.int64)
    copies = np.clip(copies, 0, MOST_COPIES * count)
    part, at = np.zeros(len(size), np.int64), np.full(len(size), -1, np.int64)
    rest = int(round(target - (size * copies).sum()))
    able = np.flatnonzero((size > 0) & ((copies < MOST_COPIES * count) if rest > 0 else (copies > 0)))
    if rest and len(able):
        k = next((k for k in able if size[k] >= abs(rest)), able[-1])
        part[k] = np.sign(rest) * min(abs(rest), int(size[k]))
        at[k] = copies[k] % count[k] if rest > 0 else 0
    return pd.DataFrame({"source": source["source"], "size": source["size"], "rate": rate, "base": copies // count,
                         "more": copies % count, "part": part, "part_at": at})


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5) -> DataFrame:
    """How often the mix reads each document so that every source meets its target.

    Returns a row for each row of ``docs``: doc_id, source, size (words),
    source_size, target (of its source), rate, copies (whole readings) and taken
    (words read; for one document of a source the last reading may be cut or
    a part be added). Null sources are one source. Texts without words are read
    once and add nothing.
    """
    ship_package()
    sizes = stored(docs.select("doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size")), "sizes")
    counts = sizes.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    targets = stored(source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share), "targets")
    # A group holds one row for each document size that occurs in the source.
    copies = (
        counts.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .select("source", "size", "n", "target").groupBy("source")
        .applyInPandas(rounded_copies, "source string, size long, rate double, base long, more long, part long, part_at long")
    )
    plan = stored(copies.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
                  .drop("_source").withColumnRenamed("source", "_source").withColumnRenamed("size", "_size"), "copies")
    placed = numbered(sizes, ["source", "size"], ["doc_id"], "place", sizes.count())
    read_times = F.col("base") + (F.col("place") < F.col("more")).cast("long")
    part = F.when(F.col("place") == F.col("part_at"), F.col("part")).otherwise(0)
    return placed.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))).select(
        "doc_id", "source", "size", "source_size", "target", "rate", read_times.alias("copies"),
        (read_times * F.col("size") + part).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is read in whole."""
    copies = mix_sources(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").cast("int").alias("_copies"))
    read_once = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id"))).where("_copies > 0")
    return read_once.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*[docs[c] for c in docs.columns])


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: sources weigh 5, 2, 1 in turn and share one and a half times all words."""
    return mix_sources(read(spark, data_dir, "documents"))
