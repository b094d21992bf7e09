"""Mix sources to target weights using Efraimidis-Spirakis sampling (2006).

Each source first contributes as many full epochs as fit its target. The remainder is a weighted
sample without replacement: each document gets an exponentially distributed key divided by its
quality, and documents are selected in key order until their cumulative size fills the remainder.

Running totals are computed over range partitions, so no source is processed in a single task. The
result is one cutoff key per source, which each document can be compared against within its own
partition. Only duplicate rows exactly at a cutoff need a row-level running total.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    isnan,
    least,
    length,
    lit,
    log,
    monotonically_increasing_id,
    nanvl,
    regexp_count,
    regexp_replace,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fleetmart.llm.frames import nest_columns, unnest_columns, deterministic_uniform
from fleetmart.llm.words import WORD_PATTERN
from fleetmart.operators.joins import lookup_join
from fleetmart.operators.ordering import number_rows, running_totals
from fleetmart.sources.scratch import stage

MIN_QUALITY = 1e-9


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    quality: Column,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target``, ``copies`` and the size ``taken``.

    ``weights`` has ``source`` and ``weight`` columns. The budget, ``budget_share`` of the total
    size, is allocated to sources by weight. Each target is capped at ``max_epochs`` times the
    source size, and the excess is redistributed to the other sources. Documents are never split,
    so a source misses its target by at most half a document.

    A null source is treated as a separate source, and sources without a positive weight get no
    budget. Null and negative sizes become 0, and those documents get no copies. Documents with
    null or zero quality are sampled last. Rows with a null id derive their sampling key from size
    and quality. Duplicate rows share a key but are selected individually. Other columns pass
    through. The result is deterministic for a given seed.
    """
    doc_id = docs[id_column]
    size = greatest(size.cast("long"), lit(0))
    quality = greatest(nanvl(quality.cast("double"), lit(0.0)), lit(MIN_QUALITY))
    uniform = deterministic_uniform(
        doc_id, lit(seed), when(doc_id.isNull(), struct(size, quality))
    )
    nested = nest_columns(
        docs,
        source=_null_safe_key(docs[source]),
        size=size,
        key=-log(uniform) / quality,
    )
    sizes_by_key = stage(
        nested.groupBy("source", "key", "size").agg(F.sum("size").alias("sizes"))
    )
    targets = _targets(sizes_by_key, weights, budget_share, max_epochs)
    plan = stage(
        targets.join(_sampling_cutoffs(sizes_by_key, targets), "source", "left")
    )
    copies = expr("if(size > 0, epochs + if(sampled, 1, 0), 0)")
    return unnest_columns(
        _with_sampled_flag(nested, plan),
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        copies=copies,
        taken=copies * col("size"),
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times and add a 1-based ``epoch``."""
    selected = mixed.filter(col("copies") > 0)
    return selected.withColumn("epoch", explode(sequence(lit(1), "copies")))


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign weights from ``cycle`` to sources round-robin, in code point order with nulls last."""
    sources = docs.select(
        docs[source].alias("source"), docs[source].isNull().alias("unnamed")
    )
    numbered = number_rows(sources.distinct(), ["unnamed", "source"], "place")
    weight = lit([float(weight) for weight in cycle])[(col("place") - 1) % len(cycle)]
    return numbered.select("source", weight.alias("weight"))


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def prose_quality(text: Column) -> Column:
    """Return a heuristic quality score in [0, 1], for use when no model score is available.

    The score drops steeply as the proportion of digits, punctuation and symbols increases.
    """
    prose_length = length(regexp_replace(text, r"[^a-z\s\p{L}\p{M}]+", ""))
    return F.pow(try_divide(prose_length, length(text)), 8)


def _null_safe_key(source: Column) -> Column:
    """Wrap the join key in a struct, since null fields match in a join and bare nulls do not."""
    return struct(source.cast("string").alias("name"))


def _sampling_cutoffs(sizes_by_key: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each source's ``cutoff``: the last sampled key and the budget remaining for it."""
    remaining_budget = expr(
        "target - epochs * source_size - (cumulative_sizes - sizes)"
    )
    return (
        lookup_join(
            running_totals(sizes_by_key, ["source"], ["key", "size"], ["sizes"]),
            targets,
            "source",
        )
        .withColumn("room", remaining_budget)
        .filter("size / 2 < room")
        .groupBy("source")
        .agg(F.max(struct("key", "size", "sizes", "room")).alias("cutoff"))
    )


def _with_sampled_flag(nested: DataFrame, plan: DataFrame) -> DataFrame:
    """Join rows to their source's plan and flag those ``sampled`` for the final partial epoch."""
    sort_key = struct("key", "size")
    cutoff = struct("cutoff.key", "cutoff.size")
    flagged = lookup_join(nested, plan, "source", "left").withColumn(
        "sampled", sort_key <= cutoff
    )
    exceeds_budget = expr("cutoff.sizes - cutoff.size / 2 >= cutoff.room")
    if plan.filter(exceeds_budget).isEmpty():
        return flagged
    is_tied = sort_key.eqNullSafe(cutoff) & exceeds_budget
    # A unique tiebreaker lets any number of identical rows be spread across range partitions.
    tied = stage(
        flagged.filter(is_tied).withColumn("serial", monotonically_increasing_id())
    )
    order = [xxhash64(col("row").cast("string")), "serial"]
    resolved_ties = running_totals(tied, ["source"], order, ["size"]).withColumn(
        "sampled", expr("cumulative_size - size / 2 < cutoff.room")
    )
    return flagged.filter(~is_tied).unionByName(resolved_ties.select(flagged.columns))


def _targets(
    sizes_by_key: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` size and the number of full ``epochs`` it contains.

    This is a water-filling allocation: after redistribution, all uncapped sources get the same
    size per unit of weight. Sources reach their caps in order of cap / weight. Capping too few or
    too many sources underestimates the size per weight, so the correct value is the maximum over
    all prefixes of that order.
    """
    valid_weights = weights.filter((col("weight") > 0) & ~isnan("weight"))
    source_weights = valid_weights.groupBy(
        _null_safe_key(col("source")).alias("source")
    ).agg(F.sum("weight").cast("double").alias("weight"))
    sources = stage(
        sizes_by_key.groupBy("source")
        .agg(F.sum("sizes").alias("source_size"))
        .join(source_weights, "source", "left")
        .withColumn("cap", col("source_size") * max_epochs)
    )
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cumulative = running_totals(
        sources.dropna(subset="weight"),
        [],
        [expr("cap / weight"), "source"],
        ["cap", "weight"],
    )
    remaining_budget = budget - expr("cumulative_cap - cap")
    remaining_weight = expr("total_weight - cumulative_weight + weight")
    size_per_weight = (
        cumulative.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    )
    target = least(
        col("cap").cast("double"), coalesce("weight", lit(0.0)) * size_per_weight
    )
    epochs = floor(target / greatest("source_size", lit(1)))
    return sources.select(
        "source", "source_size", target.alias("target"), epochs.alias("epochs")
    )
