"""Mix corpus sources to target weights using systematic sampling.

Each document's expected number of copies is its source's target divided by its source's size. These
values are summed cumulatively within the source, starting from one random offset, and a document is
emitted once per integer its interval crosses, i.e. its expected count rounded down or up. Documents
are sorted by size, so a source's word count misses its target by less than its longest document.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.documents import hash_to_uniform
from reeltally.operators.ordered import SlicedWindow
from reeltally.operators.skew import join_lookup
from reeltally.sources.scratch import Workspace, materialise
from reeltally.sources.sizing import get_shuffle_partitions

Weights = Mapping[str | None, float] | DataFrame

# Copies of a heavily duplicated row are emitted in chunks of this size.
LOT_COPIES = 1000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Decimal sums are exact, so they do not depend on how the rows are partitioned.
_DECIMAL_TYPE = "decimal(13, 12)"


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each row to include in the mix.

    The word budget, ``share`` times the corpus word count, is allocated to sources by ``weights``,
    a mapping or a DataFrame of ``source`` and ``weight``. Each source is capped at ``max_epochs``
    times its own word count; any excess is redistributed to the other sources by weight.

    Returns ``doc_id``, ``source``, ``size`` (words split on ASCII whitespace), ``source_size``, the
    source's ``target`` and ``copies``. Null is treated as a regular source, and a source with no
    positive weight or no words gets no copies. Null text has size 0. Duplicate rows and rows with a
    null id are each counted, and other columns are ignored. The plan is deterministic for a seed.
    """
    plan = _plan_mix(docs, weights, share, max_epochs, seed)
    return plan.select(
        "doc_id", "group.source", "size", "source_size", "target", "copies"
    )


def mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Return the input rows with all columns, each replicated according to ``plan_mix``.

    Rows with the same id, source and text are interchangeable. Empty input gives empty output.
    """
    plan = _plan_mix(docs, weights, share, max_epochs, seed).groupBy("identity")
    plan = plan.agg(
        F.sum("copies").alias("copies"), (F.count("*") > 1).alias("is_repeated")
    )
    sampled = materialise(plan.filter(F.col("copies") > 0))
    rows = docs.select(_document_key(), F.struct("*").alias("row"))
    chunks = rows.join(sampled.filter(~F.col("is_repeated")), "identity").select(
        "row", "copies"
    )
    duplicates = sampled.filter("is_repeated")
    if not duplicates.isEmpty():
        chunks = chunks.union(
            _distribute_copies(
                rows.dropDuplicates(["identity"]).join(duplicates, "identity")
            )
        )
    return chunks.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _distribute_copies(rows: DataFrame) -> DataFrame:
    """Split each row's ``copies`` across partitions, since one row may dominate the mix."""
    chunk_starts = F.sequence(F.lit(0), F.col("copies") - 1, F.lit(LOT_COPIES))
    chunks = rows.withColumn("first", F.explode(chunk_starts))
    chunks = chunks.repartition(
        get_shuffle_partitions(rows.sparkSession), "identity", "first"
    )
    return chunks.select(
        "row", F.least(F.col("copies") - F.col("first"), F.lit(LOT_COPIES))
    )


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("source", "text").alias("content")).alias(
        "identity"
    )


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("group")


def _plan_mix(
    docs: DataFrame, weights: Weights, share: float, max_epochs: float, seed: int
) -> DataFrame:
    spark = docs.sparkSession
    if isinstance(weights, Mapping):
        pairs = [(source, float(weight)) for source, weight in weights.items()]
        weights = spark.createDataFrame(pairs, "source string, weight double")
    size = (
        F.zeroifnull(F.regexp_count("text", F.lit(_WORD_PATTERN)))
        .cast("long")
        .alias("size")
    )
    random_key = hash_to_uniform(F.lit(seed), "doc_id").alias("draw")
    # Tiebreaker that lets identical rows be split across tasks. It is materialised before use.
    row_id = F.monotonically_increasing_id().alias("serial")
    with Workspace(spark, "mixing") as workspace:
        sizes = workspace.save(
            docs.select(_document_key(), _source_join_key(), size, random_key, row_id)
        )
        targets = workspace.save(
            _compute_source_targets(workspace, sizes, weights, share, max_epochs)
        )
        rows = join_lookup(sizes, targets, ["group"], ["identity"], sizes="count")
        order_by = ["size", "draw", "identity", "serial"]
        window = SlicedWindow.of(rows.drop("count"), ["group"], order_by)

    # The integer part of ``due`` always yields that many copies, so only the fraction is summed.
    base_copies = F.floor("due")
    fraction = (F.col("due") - base_copies).cast(_DECIMAL_TYPE)
    start = F.col("before") + hash_to_uniform(F.lit(seed), "group").cast(_DECIMAL_TYPE)
    copies = (base_copies + F.floor(start + fraction) - F.floor(start)).cast("long")
    rows = window.accumulate(sums_before={"before": fraction}).rows
    return rows.withColumns({"doc_id": F.col("identity.doc_id"), "copies": copies})


def _compute_source_targets(
    workspace: Workspace,
    sizes: DataFrame,
    weights: DataFrame,
    share: float,
    max_epochs: float,
) -> DataFrame:
    """Compute each source's ``target`` word count and expected copies per document (``due``).

    This is water-filling: a target is the source's weight times a common level, up to its cap. Sort
    sources by the level at which they saturate. For each, assume all earlier ones are saturated and
    the rest share the remaining budget. The true level is the maximum, so no iteration is needed.
    """
    weights = weights.filter(F.col("weight") > 0).groupBy(_source_join_key())
    sources = sizes.groupBy("group").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("count")
    )
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    weights = weights.agg(F.sum(weight.cast("double")).alias("weight"))
    sources = workspace.save(sources.join(weights, "group", "left"))

    # Sources without a weight sort first and only contribute their word counts to the budget.
    saturation_levels = sources.withColumn("full_at", cap / weight)
    totals = SlicedWindow.of(saturation_levels, [], ["full_at", "group"]).accumulate(
        sums_before={
            "filled": F.when(weight > 0, F.col("source_size")),
            "spent": weight,
        },
        group_sums={"words": F.col("source_size"), "weights": weight},
    )
    remaining = share * F.col("words") - float(max_epochs) * F.col("filled")
    (level,) = totals.rows.agg(
        F.max(F.try_divide(remaining, F.expr("weights - spent")))
    ).first()
    target = F.least(cap, F.zeroifnull(weight) * (level or 0.0))
    epochs = F.least(
        F.zeroifnull(F.try_divide(target, "source_size")), F.lit(float(max_epochs))
    )
    return sources.select(
        "group", "count", "source_size", target.alias("target"), epochs.alias("due")
    )
