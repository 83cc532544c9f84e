"""Mixing sources to target weights by pivotal dependent rounding (Deville and Tillé, 1998), in SQL functions only.

A source's target gives all its documents one fractional number of copies. Rounding each on its own would
miss the target by the sum of many errors. Here two documents at a time trade their fractions, in words,
until one is whole, so the source's total never changes and only its very last fraction is left to round.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehold.functions.measures import named
from gatehold.llm.documents import (
    join_results,
    quoted_columns,
    document_key,
    unique_column_name,
    text_or_empty,
    word_count,
)
from gatehold.llm.tables import stage, stage_with_metrics
from gatehold.operators.joins import broadcast_if_small
from gatehold.operators.lineage import checkpoint
from gatehold.operators.ranking import number_rows

# By source name, with 0 for those not named; or a cycle dealt to the sources in code-point order, null last.
Weights = Mapping[str | None, float] | Sequence[float]


def _key() -> Column:
    return document_key("source", "text")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("weights must be given and not be negative")
    if isinstance(weights, Mapping):
        by_name = [
            F.lit(x)
            for name, weight in zip(weights, values)
            if name is not None
            for x in (name, weight)
        ]
        named_weight = F.try_element_at(
            F.create_map(*by_name).cast("map<string,double>"), "source"
        )
        weight = F.when(
            F.col("source").isNull(), float(weights.get(None, 0))
        ).otherwise(named_weight)
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    numbered = number_rows(sources, [F.asc_nulls_last("source")], "position")
    return numbered.withColumn(
        "weight", F.lit(values)[(F.col("position") - 1) % len(values)]
    ).drop("position")


def source_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add ``target``: each source's share of the budget by ``weight``, up to ``max_copies`` times ``source_size``.

    What exceeds a source's limit is shared among the others, until none is above. A round reads one row of sums.
    """
    limit = F.col("source_size").cast("double") * max_copies
    per_weight, n_full = 0.0, -1
    while True:
        full = limit < F.col("weight") * per_weight
        sums = sources.agg(
            F.count_if(full).alias("n_full"),
            F.sum(F.when(full, limit).otherwise(0.0)).alias("given"),
            F.sum(F.when(~full, F.col("weight"))).alias("open_weight"),
        ).first()
        if sums.n_full == n_full or not sums.open_weight:
            return sources.withColumn(
                "target", F.least(limit, F.col("weight") * per_weight)
            )
        per_weight = max(per_weight, (budget - sums.given) / sums.open_weight)
        n_full = sums.n_full


def _pivotal_sampling_step(state: Column, challenger: Column, salt: str) -> Column:
    """Move mass between the holder and a challenger until one is full or empty; the other is the next holder.

    Each has a ``key``, a ``capacity`` in words and a ``mass`` within it. The direction is drawn with the odds
    that leave both expected masses as they were. Keys that became full are added to ``raised``.
    """
    holder, raised = state["holder"], state["raised"]
    total = holder["mass"] + challenger["mass"]
    most = F.least(holder["capacity"], total)
    least = F.greatest(total - challenger["capacity"], F.lit(0.0))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(salt), challenger["key"]), 11) / float(
        1 << 53
    )

    def holding(unit: Column, mass: Column, keys: Column) -> Column:
        return F.struct(
            unit.withField("mass", mass).alias("holder"), keys.alias("raised")
        )

    def towards(winner: Column, loser: Column) -> Column:
        filled = holding(
            loser, total - winner["capacity"], F.array_append(raised, winner["key"])
        )
        return F.when(total >= winner["capacity"], filled).otherwise(
            holding(winner, total, raised)
        )

    holder_wins = draw * (most - least) < holder["mass"] - least
    return F.when(holder_wins, towards(holder, challenger)).otherwise(
        towards(challenger, holder)
    )


def _sample_fractional_copies(
    fractions: DataFrame, n_leaves: int, fan_in: int, seed: int
) -> DataFrame:
    """The keys whose fraction becomes a whole copy, from rows of ``source``, ``node`` (a leaf) and ``unit``.

    Every node of a source's tree settles its units and hands one residual to its parent. No task sees more
    than about ``fan_in`` units of a node, however large the source. The largest go first, so that the residual
    tends to be a small one. The root's goes to the nearer end.
    """
    raised = []
    for level in count():
        units = F.col("units")
        first = F.struct(
            units[0].alias("holder"), F.array().cast("array<binary>").alias("raised")
        )
        state_type = "struct<holder:struct<capacity:double,key:binary,mass:double>,raised:array<binary>>"
        settled = F.aggregate(
            F.slice(units, 2, F.size(units)),
            first.cast(state_type),
            lambda state, unit: _pivotal_sampling_step(state, unit, f"{seed}:{level}"),
        )
        largest_first = F.sort_array(F.collect_list("unit"), asc=False)
        nodes = fractions.groupBy("source", "node").agg(largest_first.alias("units"))
        nodes = stage(
            nodes.select("source", "node", F.inline(F.array(settled))), "mix-level"
        )
        raised.append(nodes.select(F.explode("raised").alias("key")))
        if fan_in**level >= n_leaves:
            last = nodes.filter("2 * holder.mass >= holder.capacity").select(
                "holder.key"
            )
            return reduce(DataFrame.union, raised, last)
        fractions = nodes.selectExpr(
            "source", f"node DIV {fan_in:d} AS node", "holder AS unit"
        )


def _plan(
    units: DataFrame,
    weights: Weights,
    volume: float,
    max_copies: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    """Per ``key`` of a distinct document, its ``plan``, whose ``copies`` are those of all its ``n_rows`` together."""
    sources, totals = stage_with_metrics(
        units.groupBy("source").agg(
            *named(
                source_size="sum(size * n_rows)",
                n_leaves=f"ceil(count(*) / {fan_in:d})",
            )
        ),
        "mix-sources",
        words="coalesce(sum(source_size), 0)",
        n_leaves="coalesce(max(n_leaves), 0)",
    )
    targets = source_targets(
        _with_weights(sources, weights), volume * totals["words"], max_copies
    )
    targets = broadcast_if_small(targets.withColumnRenamed("source", "name"))
    units = units.join(targets, F.col("source").eqNullSafe(F.col("name")))
    units = units.withColumn(
        "wanted", F.expr("if(size = 0, 0, target / source_size) * n_rows")
    )
    fractions = units.filter("wanted > floor(wanted)").selectExpr(
        "source",
        f"pmod(xxhash64({seed:d}, key), n_leaves) AS node",
        "struct(double(size) AS capacity, key, (wanted - floor(wanted)) * size AS mass) AS unit",
    )
    raised = _sample_fractional_copies(
        fractions, totals["n_leaves"], fan_in, seed
    ).withColumn("extra", F.lit(1))
    plan = "struct(size, source_size, target, n_rows, floor(wanted) + coalesce(extra, 0) AS copies) AS plan"
    return units.join(raised, "key", "left").selectExpr("key", plan)


def _distribute_copies(docs: DataFrame, plans: DataFrame, name: str) -> DataFrame:
    """The rows that the plans are for, each with its plan under ``name`` and an even share of the ``copies``.

    A document's rows are numbered consecutively, so that each has another remainder by ``n_rows``.
    """
    others = F.xxhash64(F.to_json(F.struct(*quoted_columns(docs.drop("text"))))).alias(
        "others"
    )
    rows = docs.select(
        _key().alias("key"), others, F.struct(*quoted_columns(docs)).alias("row")
    )
    # The serial number lets the sort cut the rows of even a single document into ranges.
    rows = checkpoint(
        rows.join(broadcast_if_small(plans), "key").withColumn(
            "serial", F.monotonically_increasing_id()
        )
    )
    share = F.col("plan").withField(
        "copies", F.expr("(plan.copies + turn % plan.n_rows) DIV plan.n_rows")
    )
    return number_rows(rows, ["key", "others", "serial"], "turn").select(
        "row.*", share.alias(name)
    )


def _with_plan(
    docs: DataFrame,
    name: str,
    weights: Weights,
    volume: float,
    max_copies: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    """Add the struct ``name`` with each row's ``size``, ``source_size``, ``target`` and ``copies``."""
    if volume < 0 or max_copies < 0 or fan_in < 2:
        raise ValueError(
            "volume and max_copies must not be negative, and fan_in must be 2 or more"
        )
    sized = docs.select(
        _key().alias("key"), "source", word_count(text_or_empty()).alias("size")
    )
    units = sized.groupBy("key", "source", "size").agg(F.count("*").alias("n_rows"))
    units, found = stage_with_metrics(
        units, "mix-units", repeated="count_if(n_rows > 1)"
    )
    plans = _plan(units, weights, volume, max_copies, seed, fan_in)
    planned = join_results(docs, _key(), plans.withColumnRenamed("plan", name))
    if not found["repeated"]:
        return planned
    return planned.filter(F.col(name)["n_rows"] == 1).union(
        _distribute_copies(docs, plans.filter("plan.n_rows > 1"), name)
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 64,
) -> DataFrame:
    """Decide how often to take each document, so that sources share ``volume`` times all words by weight.

    Adds ``size`` (words), ``source_size``, ``target`` (the source's, in words) and ``copies``, replacing columns
    of those names. ``copies`` is ``target / source_size`` rounded down or up, and a source ends within half a
    document of its target. Draws are hashes of the seed and the documents, so reruns agree on any partitioning.

    A null source is a source like any other. A text that is null or has no words is not taken; a long one is
    taken whole or not at all. Ids may be null or reused. Repeated rows all count, and share their copies
    evenly, so that no number of them takes a source further from its target. No rows give no rows.
    """
    name = unique_column_name(docs, "_plan")
    planned = _with_plan(docs, name, weights, volume, max_copies, seed, fan_in)
    fields = {field: F.col(name)[field] for field in ("size", "source_size", "target")}
    return planned.withColumns(
        {**fields, "copies": F.col(name)["copies"].cast("int")}
    ).drop(name)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 64,
) -> DataFrame:
    """The mix itself: each row, with all its columns unchanged, as many times as ``plan_mix`` takes it."""
    name = unique_column_name(docs, "_plan")
    planned = _with_plan(docs, name, weights, volume, max_copies, seed, fan_in)
    repeats = F.array_repeat(F.lit(True), F.col(name)["copies"].cast("int"))
    return planned.withColumn(name, F.explode(repeats)).drop(name)
