"""Entity resolution: match members by shared identifiers and by near-duplicate names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    levenshtein,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from starkeep.operators.relational import broadcast_if_small, lookup_join
from starkeep.session import checkpointed
from starkeep.sources.scratch import scratch_tables

# An identifier shared by more members than this is treated as a placeholder and not used for matching.
MAX_MEMBERS_PER_IDENTIFIER = 10

_TILE_MEMBERS = 500


def resolve_identities(
    df: DataFrame,
    member: str,
    identifier: str,
    most_holders: int = MAX_MEMBERS_PER_IDENTIFIER,
) -> DataFrame:
    """Group members that are transitively linked by shared identifiers.

    Returns each member with `master_id` (the minimum member ID in its group) and `group_size`.
    Members sharing an identifier are linked only to the minimum member ID, not pairwise.
    """
    member_identifiers_df = (
        df.select(member, identifier).where(col(identifier).isNotNull()).distinct()
    )
    shared_identifiers_df = (
        member_identifiers_df.groupBy(identifier)
        .agg(F.min(member).alias("low"), count("*").alias("holders"))
        .where(col("holders").between(2, most_holders))
    )
    edges_df = lookup_join(
        member_identifiers_df, shared_identifiers_df, [identifier], "inner"
    ).select(member, "low")
    components_df = connected_components(edges_df).toDF(member, "master_id")
    group_sizes_df = components_df.groupBy("master_id").agg(
        count("*").alias("group_size")
    )
    return (
        df.select(member)
        .distinct()
        .join(lookup_join(components_df, group_sizes_df, ["master_id"]), member, "left")
        .withColumn("master_id", coalesce("master_id", member))
        .fillna({"group_size": 1})
    )


def connected_components(df: DataFrame) -> DataFrame:
    """Label each connected `node` in a two-column edge list with its component's `smallest` node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), so the number of iterations is logarithmic in the length of
    the longest chain. Each iteration is materialized, which also resets Spark's size estimates.
    """
    node_cols = df.columns
    edges_df = df.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    with scratch_tables(df.sparkSession) as materialize:
        edges_df = materialize(edges_df.where("high != low").distinct())
        while not _has_converged(edges_df):
            edges_df = materialize(_small_star(_large_star(edges_df)))
        edges_df = checkpointed(edges_df)
    roots_df = edges_df.select("low").distinct().withColumn("high", col("low"))
    return edges_df.unionByName(roots_df).toDF("node", "smallest")


def find_one_edit_pairs(
    df: DataFrame, key: str, text: str, blocking_cols: Sequence[str] = ()
) -> DataFrame:
    """Find pairs of distinct, non-empty strings at edit distance 1 that match on `blocking_cols`.

    Returns `key` and `text` for one side, and `other_<key>` and `other_<text>` for the other.

    Two strings are one edit apart if and only if deleting the same position from both, or one
    position from the longer, makes them equal. Joining on a hash of each deletion variant
    therefore avoids comparing unrelated strings.
    """
    other_key = f"other_{key}"
    # Most variants occur only once. Alphabet size and string length bound how many strings share one.
    variant_count = count("*").over(Window.partitionBy("variant"))
    variants_df = _hash_deletion_variants(df, key, text, blocking_cols).withColumn(
        "sharers", variant_count
    )
    variants_df = checkpointed(variants_df.where("sharers > 1").drop("sharers"))
    positions_overlap = expr("first <= other_last AND other_first <= last")
    is_substitution = positions_overlap & (col(key) < col(other_key))
    is_insertion = expr("first = 0 AND other_first > 0")
    # Spark's size estimate ignores the explode, so force a sort-merge join to prevent a broadcast.
    candidates_df = (
        variants_df.hint("merge")
        .join(
            variants_df.toDF("variant", other_key, "other_first", "other_last"),
            "variant",
        )
        .where(is_substitution | is_insertion)
        .select(key, other_key)
        .distinct()
    )
    return (
        candidates_df.join(df.select(key, text), key)
        .join(df.select(key, text).toDF(other_key, f"other_{text}"), other_key)
        .where(levenshtein(text, f"other_{text}", 1) == 1)
    )


def find_near_duplicates(
    df: DataFrame, member: str, text: str, blocking_cols: Sequence[str]
) -> DataFrame:
    """Find all member pairs that match on `blocking_cols` and whose `text` is at most one edit apart.

    Returns `member`, the larger `other_<member>`, `blocking_cols` and `distance`. Matching runs on
    distinct strings only. A very common string unavoidably yields many pairs, so its members are
    salted into tiles and the tile pairs are distributed across all tasks.
    """
    group_cols = [*blocking_cols, text]
    df = checkpointed(df.select(member, *group_cols).dropna())
    groups_df = df.groupBy(*group_cols).agg(
        F.min(member).alias("group"), count("*").alias("size")
    )
    groups_df = checkpointed(
        groups_df.withColumn("tiles", ceil(col("size") / _TILE_MEMBERS))
    )
    fuzzy_df = find_one_edit_pairs(groups_df, "group", text, blocking_cols).select(
        "group", "other_group", lit(1)
    )
    exact_df = groups_df.where("size > 1").selectExpr(
        "group", "group AS other_group", "0 AS distance"
    )
    group_pairs_df = checkpointed(exact_df.union(fuzzy_df))

    matched_groups_df = group_pairs_df.select(
        explode(array("group", "other_group")).alias("group")
    )
    groups_df = checkpointed(groups_df.join(matched_groups_df, "group", "left_semi"))
    tile = pmod(xxhash64(member), col("tiles")).alias("tile")
    members_df = lookup_join(df, broadcast_if_small(groups_df), group_cols, "inner")
    members_df = members_df.select("group", tile, member, *blocking_cols)
    tiles_df = groups_df.select("group", explode(sequence(lit(0), col("tiles") - 1)))
    left_keys = ["group", "tile"]
    right_keys = ["other_group", "other_tile"]
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_pairs_df = (
        group_pairs_df.join(tiles_df.toDF(*left_keys), "group")
        .join(tiles_df.toDF(*right_keys), "other_group")
        .repartition(num_partitions, *left_keys, *right_keys)
    )
    return (
        tile_pairs_df.join(members_df, left_keys)
        .join(
            members_df.select(*left_keys, member).toDF(*right_keys, "_partner"),
            right_keys,
        )
        .where((col("distance") > 0) | (col(member) < col("_partner")))
        .select(
            least(member, "_partner").alias(member),
            greatest(member, "_partner").alias(f"other_{member}"),
            *blocking_cols,
            "distance",
        )
    )


def _hash_deletion_variants(
    df: DataFrame, key: str, text: str, blocking_cols: Sequence[str]
) -> DataFrame:
    """Hash each string and each of its single-character deletion variants.

    Deleting any character in a run of identical characters gives the same variant, so each run
    yields one row, spanning positions `first` to `last`. Both are 0 for the unmodified string.
    """
    variant = expr("IF(first = 0, _text, overlay(_text PLACING '' FROM first FOR 1))")
    suffix_sql = "trim(LEADING substr(_text, first, 1) FROM substr(_text, first))"
    return (
        df.withColumn("_text", col(text))
        .withColumn("first", expr("explode(sequence(0, length(_text)))"))
        .where("first <= 1 OR substr(_text, first, 1) != substr(_text, first - 1, 1)")
        .select(
            xxhash64(*blocking_cols, variant).alias("variant"),
            key,
            "first",
            expr(f"IF(first = 0, 0, length(_text) - length({suffix_sql}))").alias(
                "last"
            ),
        )
    )


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _get_min_neighbours(edges_df).withColumnRenamed("high", "low")
    return lookup_join(edges_df, min_neighbours_df, ["low"]).select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined_df = lookup_join(edges_df, _get_min_neighbours(edges_df), ["high"], "inner")
    return joined_df.select(node.alias("high"), col("lowest").alias("low")).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    edges_by_node = edges_df.unpivot([], ["high", "low"], "end", "node").groupBy("node")
    is_unresolved = bool_or(col("end") == "high") & (count("*") > 1)
    return edges_by_node.agg(is_unresolved.alias("tangled")).where("tangled").isEmpty()
