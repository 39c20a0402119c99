"""Mixing document sources to target weights with capped repetition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkwell.sources.tables import written
from inkwell.operators.merge import dense_ids

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: A document is repeated so often at most.
MAX_EPOCHS = 3
#: Leading bits of a document's draw that choose its cell; sizes are summed by cell first.
CELL_BITS = 12


def source_targets(sources: DataFrame, weights: tuple[int, ...], max_epochs: int) -> DataFrame:
    """Words to take from each source: ``sources`` (``source``, ``source_size``) with ``target``.

    Capped water-filling.  All sizes together are shared by weight; a source that would need more than
    ``max_epochs`` repetitions is held there and its excess is shared among the others, until none is
    above.  Each round reads two sums; the table itself stays on the cluster.
    """
    ranked = dense_ids(sources, F.col("source").asc_nulls_last(), -1)
    cycle = F.array(*map(F.lit, weights))
    ranked = written(
        ranked.select(
            "source",
            "source_size",
            F.get(cycle, F.pmod("id", F.lit(len(weights))).cast("int")).cast("double").alias("weight"),
            (F.lit(max_epochs) * F.col("source_size")).cast("double").alias("most"),
        )
    )
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, open_weight = 0.0, None
    while True:
        full = F.col("most") <= level * F.col("weight")
        held, weight = ranked.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not weight or weight == open_weight:
            break
        level, open_weight = (total - (held or 0.0)) / weight, weight
    return ranked.select("source", "source_size", F.least("most", level * F.col("weight")).alias("target"))


def _source_plan(sized: DataFrame, weights: tuple[int, ...], max_epochs: int) -> DataFrame:
    """What happens to each source: ``source``, ``source_size``, ``target``, ``whole`` and ``cut``.

    All documents are taken ``whole`` times, and those drawn up to ``cut`` once more.  The cut is found
    from the sizes of cells of the draw, and within one cell per source document by document.
    """
    cells = written(sized.groupBy("source", "cell").agg(F.sum("size").alias("cell_size")))
    sources = cells.groupBy("source").agg(F.sum("cell_size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = written(
        source_targets(sources, weights, max_epochs)
        .withColumn("whole", F.floor(rate))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    )
    before = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cut_cells = (
        cells.withColumn("before", F.coalesce(F.sum("cell_size").over(before), F.lit(0)))
        .join(targets.select(F.col("source").alias("_source"), "rest"), F.expr("source <=> _source"))
        .where("before < rest AND rest <= before + cell_size")
        .select("_source", F.col("cell").alias("_cell"), (F.col("rest") - F.col("before")).alias("room"))
    )
    in_cell = Window.partitionBy("source").orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    cuts = (
        sized.join(written(cut_cells), F.expr("source <=> _source AND cell = _cell"))
        .withColumn("fits", F.sum("size").over(in_cell) - F.col("size") / 2 <= F.col("room"))
        .groupBy("_source")
        .agg(F.coalesce(F.max(F.expr("IF(fits, draw, NULL)")), F.min("draw") - 1).alias("cut"))
    )
    return written(targets.join(cuts, F.expr("source <=> _source"), "left").drop("_source", "rest"))


def mix_sources(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 17,
) -> DataFrame:
    """How often each document enters the mix: the documents with four more columns.

    ``size`` (words between ASCII white space, 0 for NULL), ``source_size``, ``target`` (words its source
    should give) and ``copies``; columns that already have these names are replaced.  Every document of
    a source is taken the same whole number of times.  For the fraction that remains, documents in a
    seeded random order are taken once more until their words reach it, so a source misses its target
    by half a document.  Reruns give the same mix.  Rows that repeat an id are taken alike.  Documents
    without a source are a source of their own, the last.
    """
    size = F.coalesce(F.regexp_count(text_column, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    draw = F.xxhash64(F.lit(seed), F.col(id_column))
    sized = documents.select(F.col(source_column).alias("source"), size.alias("size"), draw.alias("draw"))
    sized = written(sized.withColumn("cell", F.shiftright("draw", 64 - CELL_BITS)))
    plan = _source_plan(sized, weights, max_epochs).select(F.struct("*").alias("_plan"))
    again = F.coalesce(draw <= F.col("_plan.cut"), F.lit(False)).cast("bigint")
    return (
        documents.join(plan, F.col(source_column).eqNullSafe(F.col("_plan.source")))
        .withColumns(
            {
                "size": size,
                "source_size": F.col("_plan.source_size"),
                "target": F.col("_plan.target"),
                "copies": F.col("_plan.whole") + again,
            }
        )
        .drop("_plan")
    )
