"""Near-duplicate detection using a Jaccard similarity join with adaptive prefix filtering (Wang, Li and Feng, 2012).

With each set's shingles sorted by ascending frequency, two similar sets share at least one prefix shingle,
or ``m`` shingles if the prefixes are extended by ``m - 1``. Each set uses the ``m`` with the lowest estimated cost,
trading more posting list scanning for fewer candidates to verify.

Sets probe the index in rounds, and only for matches in other components. In a large near-duplicate group the most
representative set probes first and usually connects the whole group, leaving nothing to compare. Rounds continue until
every cross-component pair that shares a prefix shingle has been considered, so no link between components is missed.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehold.functions.measures import named
from gatehold.llm.components import connected_components, relabel_components
from gatehold.llm.documents import quoted_columns, document_key, unique_column_name
from gatehold.llm.shingles import SHARD_BYTES, shingle_documents
from gatehold.llm.tables import stage, stage_with_metrics
from gatehold.operators.ranking import top_per_group

MAX_MATCHES = 8

# Verifying this many shingles of a candidate costs about as much as joining one posting list entry.
_SHINGLES_PER_ENTRY = 16
# From the second round on, the quota of probing sets per posting list grows by this factor each round.
_QUOTA_GROWTH = 32


def adaptive_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Build the prefix index entries for sets (``set_id``, ``shingles``), skipping shingles unique to one set.

    Each entry has its ``token``, the set size (``n``), the number of shingles after it (``rest``), the set's required
    prefix ``matches``, its maximum possible overlap (``reach``), and a score of how representative it is (``typical``).
    Prefixes are long enough for ``MAX_MATCHES``, because other sets may require more matches.
    """
    entries = sets.selectExpr(
        "set_id", "bigint(size(shingles)) AS n", "explode(shingles) AS token"
    )
    frequencies = (
        entries.groupBy("token")
        .agg((F.count("*") - 1).alias("others"))
        .filter("others > 0")
    )
    set_window = Window.partitionBy("set_id")
    running_window = set_window.orderBy("others", "token").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = entries.join(stage(frequencies, "frequencies"), "token").withColumns(
        {
            "shared": F.count("*").over(set_window),
            "typical": F.sum(F.log1p("others")).over(set_window) / F.sqrt("n"),
            "rank": F.row_number().over(running_window),
            "scanned": F.sum("others").over(running_window),
            "needed": F.expr(f"({percent:d} * n + 99) DIV 100"),
        }
    )
    prefixes = ranked.selectExpr("*", "shared - rank AS rest").filter(
        f"least(shared, rest + {MAX_MATCHES}) >= needed"
    )
    # To require m matches against a set of equal size, the prefix must extend to the entry at level m.
    # That joins all posting lists scanned so far, and leaves at most 1/m of their entries as candidates.
    level = F.expr(
        f"({2 * percent:d} * n + {99 + percent:d}) DIV {100 + percent:d} - rest"
    )
    cost = F.col("scanned") * (1 + F.col("n") / level / _SHINGLES_PER_ENTRY)
    option = F.when(
        level.between(1, F.least("needed", "rank", F.lit(MAX_MATCHES))),
        F.struct(cost, level.alias("m")),
    )
    matches = F.coalesce(F.min(option).over(set_window)["m"], F.lit(1)).alias("matches")
    max_overlap = F.col("shared").alias("reach")
    typicality = F.col("typical").cast("float")
    return prefixes.select(
        "token", "set_id", "n", "rest", matches, max_overlap, typicality
    )


def _meets_threshold_sql(overlap: str, size: str, other_size: str, percent: int) -> str:
    """Build a SQL predicate for whether two sets with these sizes and overlap meet the Jaccard threshold."""
    return f"{100 + percent:d}L * ({overlap}) >= {percent:d}L * ({size} + {other_size})"


def _in_short_prefix_sql(percent: int) -> str:
    """Build a SQL predicate for whether an entry is in the shorter prefix needed to match equal or larger sets."""
    return _meets_threshold_sql(
        f"least(rest + {MAX_MATCHES}, reach)", "n", "n", percent
    )


def _cross_component_entries(entries: DataFrame, percent: int, quota: int) -> DataFrame:
    """Return entries whose posting lists span multiple components, flagging the sets that probe in this round.

    Every cross-component pair on a list includes a set outside the list's largest component (``outsiders``). Such a
    set probes (``seeks``) if, on its list with the most outsiders, it is the most representative set or one of about
    ``quota`` sampled. Otherwise it is deferred (``waits``). ``shortest`` is the minimum set size on the entry's list.
    """
    component_stats = entries.groupBy("token", "component").agg(
        *named(
            size="count(*)",
            first="max(struct(typical, set_id))",
            shortest="min(n)",
            low=f"bool_or({_in_short_prefix_sql(percent)})",
        )
    )
    token_stats = component_stats.groupBy("token").agg(
        *named(
            outsiders="sum(size) - max(size)",
            inside="min(struct(-size, first, component)).component",
            leader="max(first).set_id",
            shortest="min(shortest)",
            low="bool_or(low)",
        )
    )
    entries = entries.join(
        stage(token_stats.filter("low AND outsiders > 0").drop("low"), "lists"), "token"
    )
    is_selected = (
        f"set_id = leader OR (set_id / pow(2, 64) + 0.5) * outsiders < {quota:d}D"
    )
    probe_decision = F.expr(
        f"if(component != inside, struct(outsiders, {is_selected} AS seeks), NULL)"
    )
    set_window = Window.partitionBy("set_id")
    is_probe = F.max(probe_decision).over(set_window)["seeks"]
    updates = {
        "seeks": is_probe.eqNullSafe(True),
        "waits": is_probe.eqNullSafe(False),
        "reach": F.max("rest").over(set_window) + 1,
    }
    return (
        entries.withColumns(updates)
        .filter(f"100 * reach >= {percent:d} * n")
        .drop("outsiders", "inside", "leader")
    )


def _generate_candidate_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Return candidate pairs (``a``, ``b``) that share at least as many prefix shingles as the probing set requires.

    The two sets belong to different components, ``low`` and ``high``.
    """
    role_sql = f"explode(if({_in_short_prefix_sql(percent)}, array(true, false), array(false))) AS smaller"
    with_roles = entries.selectExpr("*", role_sql)
    postings = with_roles.selectExpr(
        "token",
        "NOT smaller AS smaller",
        "component AS other",
        "struct(set_id, n, rest, reach) AS b",
    )
    # Join on per-component bounds first, to prune the probing set's own component and any that cannot meet the
    # threshold without joining their members.
    join_keys = ["token", "smaller", "other"]
    bounds_sql = "struct(min(b.n) AS n, max(b.rest) AS rest, max(b.reach) AS reach)"
    component_bounds = postings.groupBy(*join_keys).agg(*named(best=bounds_sql))

    def in_both_prefixes_sql(candidate: str) -> str:
        overlap = (
            f"least(least(rest, {candidate}.rest) + matches, reach, {candidate}.reach)"
        )
        return _meets_threshold_sql(overlap, "n", f"{candidate}.n", percent)

    prefix_matches = (
        with_roles.filter(
            f"seeks AND {_meets_threshold_sql('least(rest + matches, reach)', 'n', 'shortest', percent)}"
        )
        .join(component_bounds, join_keys[:2])
        .filter(f"component != other AND {in_both_prefixes_sql('best')}")
        .join(postings, join_keys)
        .filter(
            f"smaller = (n < b.n OR n = b.n AND set_id < b.set_id) AND {in_both_prefixes_sql('b')}"
        )
    )
    pair_cols = named(
        a="least(set_id, b.set_id)",
        b="greatest(set_id, b.set_id)",
        low="least(component, other)",
        high="greatest(component, other)",
    )
    # If both sets probe, each side's match count is checked against its own requirement.
    has_enough_matches = " OR ".join(
        f"count_if({side}) >= max(if({side}, matches, NULL))"
        for side in ("smaller", "NOT smaller")
    )
    return (
        prefix_matches.groupBy(*pair_cols)
        .agg(*named(enough=has_enough_matches))
        .filter("enough")
        .drop("enough")
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the candidate pairs whose full shingle sets meet the Jaccard threshold."""
    for side in "ab":
        pairs = pairs.join(
            sets.selectExpr(f"set_id AS {side}", f"shingles AS of_{side}"), side
        )
    is_similar = _meets_threshold_sql(
        "size(array_intersect(of_a, of_b))", "size(of_a)", "size(of_b)", percent
    )
    return pairs.filter(is_similar).drop("of_a", "of_b")


def similar_set_components(sets: DataFrame, percent: int) -> DataFrame:
    """Find the components of the Jaccard similarity graph of distinct sets, in the ``connected_components`` format."""
    components = sets.limit(0).selectExpr("set_id AS node", "set_id AS component")
    entries = stage(adaptive_prefixes(sets, percent), "prefixes").withColumn(
        "component", F.col("set_id")
    )
    for iteration in count():
        active_entries = _cross_component_entries(
            entries, percent, _QUOTA_GROWTH**iteration if iteration else 0
        )
        entries, probe_counts = stage_with_metrics(
            active_entries, "contested", now="count_if(seeks)", later="count_if(waits)"
        )
        if probe_counts["now"]:
            # Edges connect components rather than sets, so edges from earlier rounds are never reprocessed.
            edges = _verified(
                _generate_candidate_pairs(entries, percent), sets, percent
            ).selectExpr("low AS a", "high AS b")
            edges, edge_metrics = stage_with_metrics(edges, "links", n="count(*)")
            if edge_metrics["n"]:
                merges = connected_components(edges)
                entries = relabel_components(entries, merges)
                components = relabel_components(components, merges).unionByName(merges)
        if not probe_counts["later"]:
            return components
        # A set that has probed has already found all its relevant matches, so it can be dropped from the index.
        entries = entries.filter("NOT seeks").drop("seeks", "waits", "shortest")


def _distinct_sets(rows: DataFrame) -> DataFrame:
    members = rows.filter("set_id IS NOT NULL")
    return stage(
        members.groupBy("set_id").agg(F.any_value("shingles").alias("shingles")), "sets"
    )


def jaccard_links(
    docs: DataFrame, width: int = 5, percent: int = 75, shard_bytes: int = SHARD_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Return all pairs of similar sets (``a``, ``b``) and the document-to-set mapping (``doc_id``, ``set_id``).

    Documents with identical shingles share a set, and those that cannot match any other may be omitted. The output
    grows quadratically with the size of a near-duplicate group; to deduplicate, use ``near_duplicate_groups``.
    """
    shingled = shingle_documents(docs, width, percent, shard_bytes)
    sets = _distinct_sets(shingled)
    entries = stage(adaptive_prefixes(sets, percent), "prefixes")
    pairs = _generate_candidate_pairs(
        entries.selectExpr(
            "*", "set_id AS component", "true AS seeks", "1 AS shortest"
        ),
        percent,
    )
    return _verified(pairs, sets, percent).select("a", "b"), shingled.filter(
        "set_id IS NOT NULL"
    ).select("doc_id", "set_id")


def _assign_duplicate_groups(
    docs: DataFrame, width: int, percent: int, shard_bytes: int
) -> DataFrame:
    """Compute ``near_duplicate_groups``, plus each row's ``key`` and a ``first`` flag for the canonical document."""
    shingled = shingle_documents(docs, width, percent, shard_bytes)
    labels = similar_set_components(
        _distinct_sets(shingled), percent
    ).withColumnRenamed("node", "set_id")
    members = shingled.filter("set_id IS NOT NULL").join(labels, "set_id", "left")
    members = members.withColumn("label", F.coalesce("component", "set_id"))
    groups = members.groupBy("label").agg(
        *named(least="min(struct(doc_id IS NULL, doc_id, key))", size="count(*)")
    )
    common_cols = ["key", "doc_id", "n_shingles"]
    grouped = members.join(stage(groups, "groups"), "label").selectExpr(
        *common_cols,
        "least.doc_id AS component_id",
        "size AS component_size",
        "key = least.key AS first",
    )
    return grouped.union(
        shingled.filter("set_id IS NULL").selectExpr(
            *common_cols, "doc_id", "1L", "true"
        )
    )


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 75, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Group documents that are linked, directly or transitively, by a Jaccard similarity of at least ``percent``.

    Each document is represented by its distinct ``width``-word shingles, with A-Z lower-cased. Returns one row per
    input row: ``doc_id``, ``n_shingles``, ``component_id`` (the group's minimum ``doc_id``) and ``component_size``.
    Shingles, texts and sets are compared by 64-bit hashes; everything else is exact. Shingles are prefiltered in one
    task per ``shard_bytes`` of text, which uses about six times that much memory; increase it for a very large corpus.

    Texts that are null or have no words match nothing. Texts shorter than ``width`` words form a single shingle, and
    long texts are not truncated. Identical rows are treated like any other duplicates. Rows with a null ``doc_id`` are
    grouped too, but ``component_id`` prefers non-null ids. Other columns are ignored. Empty input gives empty output.
    """
    return _assign_duplicate_groups(docs, width, percent, shard_bytes).drop(
        "key", "first"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each of the ``near_duplicate_groups``, with all its columns.

    Rows with the same id and text are deduplicated deterministically, even if the text is empty.
    """
    key_col = unique_column_name(docs, "_key")
    rank_col = unique_column_name(docs, "_rank")
    duplicate_keys = (
        _assign_duplicate_groups(docs, width, percent, shard_bytes)
        .filter("NOT first")
        .select(F.col("key").alias(key_col))
        .distinct()
    )
    tie_break = F.to_json(F.struct(*quoted_columns(docs.drop("text"))))
    distinct_docs = top_per_group(
        docs.withColumn(key_col, document_key("text")),
        [key_col],
        [tie_break],
        1,
        rank_col,
    )
    return distinct_docs.join(duplicate_keys, key_col, "left_anti").drop(
        key_col, rank_col
    )
