"""An exact edit-distance self-join that avoids all-pairs comparison in large blocks.

Two texts that are at most k edits apart can be made equal by deleting at most k characters from each
(Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007). Candidate pairs are generated by joining on
deletion variants, so the cost scales with the number of texts and matches rather than quadratically with block size.
All pairs are compared only in small blocks, where a text has fewer neighbors than potential variants.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.joins import skew_join
from patronage.session import get_shuffle_partitions
from patronage.workspace import materialize

# The deletion property also holds for signatures of long texts: a prefix and suffix of this length. Signature variants
# find every match, so long free text costs no more than a name. Distances are always computed on the full texts.
SIGNATURE_AFFIX_LENGTH = 12


def find_similar_texts(
    df: DataFrame,
    block_keys: Sequence[str],
    text: str,
    max_edits: int,
    outline_end: int = SIGNATURE_AFFIX_LENGTH,
) -> DataFrame:
    """Return each block's pairs of distinct texts within ``max_edits``, as ``text``, ``other_text`` and ``distance``."""
    texts = (
        df.select(*block_keys, F.col(text).alias("text"))
        .dropna()
        .withColumn("_block", F.xxhash64(*block_keys))
    )
    large_blocks = materialize(
        texts.groupBy("_block")
        .count()
        .filter(F.col("count") > outline_end**2)
        .select("_block")
    )
    if large_blocks.isEmpty():
        return _match_all_pairs(texts, block_keys, max_edits)
    large_block_df, small_block_df = (
        skew_join(texts, large_blocks, ["_block"], how)
        for how in ("left_semi", "left_anti")
    )
    return _match_all_pairs(small_block_df, block_keys, max_edits).union(
        _match_by_variants(large_block_df, block_keys, max_edits, outline_end)
    )


def _match_all_pairs(
    texts: DataFrame, block_keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Compare all pairs in small blocks. Each block is collected into one row, so the pairs are never shuffled."""
    collected = texts.groupBy(*block_keys).agg(
        F.sort_array(F.collect_set("text")).alias("_texts")
    )
    exploded = collected.filter(F.size("_texts") > 1).select(
        "*", F.posexplode("_texts").alias("_place", "other_text")
    )
    pairs = exploded.withColumn(
        "text", F.explode(F.slice("_texts", 1, F.col("_place")))
    )
    distance = F.levenshtein("text", "other_text", max_edits).alias("distance")
    return pairs.select(*block_keys, "text", "other_text", distance).filter(
        F.col("distance") >= 0
    )


def _match_by_variants(
    texts: DataFrame, block_keys: Sequence[str], max_edits: int, outline_end: int
) -> DataFrame:
    """Match texts on the deletion variants of their signatures.

    If so many texts share a signature that their pairs cost more than variants, the block uses longer signatures.
    """
    affixes = F.concat(
        F.left("text", F.lit(outline_end)), F.right("text", F.lit(outline_end))
    )
    signature = F.when(F.length("text") > 2 * outline_end, affixes).otherwise(
        F.col("text")
    )
    entries = materialize(
        texts.distinct().select(
            F.struct(*block_keys).alias("block"),
            "text",
            signature.alias("outline"),
            F.xxhash64(*block_keys, signature).alias("id"),
        )
    )
    skewed_blocks = (
        entries.groupBy("block", "id")
        .count()
        .filter(F.col("count") > outline_end**2)
        .select("block")
    )
    if skewed_blocks.isEmpty():
        return _filter_by_edit_distance(entries, max_edits)
    skewed_df, remaining_df = (
        skew_join(entries, skewed_blocks, ["block"], how)
        for how in ("left_semi", "left_anti")
    )
    skewed_matches = find_similar_texts(
        skewed_df.select("block.*", "text"),
        block_keys,
        "text",
        max_edits,
        2 * outline_end,
    )
    return _filter_by_edit_distance(remaining_df, max_edits).union(skewed_matches)


def _filter_by_edit_distance(entries: DataFrame, max_edits: int) -> DataFrame:
    other_entries = entries.toDF(*(f"other_{name}" for name in entries.columns))
    candidates = (
        _meeting_outlines(entries, max_edits)
        .join(entries, "id")
        .join(other_entries, "other_id")
    )
    is_canonical_pair = (F.col("id") < F.col("other_id")) | (
        F.col("text") < F.col("other_text")
    )
    distances = candidates.filter(
        is_canonical_pair & (F.col("block") == F.col("other_block"))
    ).select(
        "block.*",
        "text",
        "other_text",
        F.levenshtein("text", "other_text", max_edits).alias("distance"),
    )
    return distances.filter(F.col("distance") >= 0)


def _meeting_outlines(entries: DataFrame, max_edits: int) -> DataFrame:
    """Pair each signature with itself and those sharing a deletion variant. Hash collisions only add candidates."""
    repartitioned = entries.repartition(
        get_shuffle_partitions(entries.sparkSession), "id"
    )
    signatures = repartitioned.select(
        "id", F.xxhash64("block").alias("block"), F.col("outline").alias("variant")
    ).distinct()
    # Delete from right to left so that each set of positions is generated once. Position 0 means no deletion.
    variants = signatures.withColumn("cut", F.length("variant") + 1)
    delete_pos = F.col("cut")
    for _ in range(max_edits):
        positions = variants.withColumn(
            "cut", F.explode(F.sequence(F.lit(0), F.greatest(delete_pos - 1, F.lit(0))))
        )
        shortened = F.when(
            delete_pos > 0, F.overlay("variant", F.lit(""), delete_pos, 1)
        ).otherwise(F.col("variant"))
        variants = positions.withColumn("variant", shortened)
    # Force a sort-merge join: Spark's size estimate ignores the exploded variants, so it might broadcast them.
    variant_keys = variants.select(
        "id", F.xxhash64("block", "variant").alias("key")
    ).hint("merge")
    pairs = (
        variant_keys.alias("one")
        .join(variant_keys.alias("other"), "key")
        .filter(F.col("one.id") < F.col("other.id"))
    )
    return (
        pairs.select("one.id", F.col("other.id").alias("other_id"))
        .union(entries.select("id", "id"))
        .distinct()
    )


def find_similar_pairs(
    df: DataFrame, block_keys: Sequence[str], key: str, text: str, max_edits: int
) -> DataFrame:
    """Return each block's row pairs with equal or similar texts, as ``key`` < ``other_{key}`` and ``distance``.

    ``key`` must be unique within a block. Rows with a null blocking key, ``key`` or ``text`` are ignored.
    """
    records = df.select(*block_keys, key, F.col(text).alias("text")).dropna()
    duplicate_texts = (
        records.groupBy(*block_keys, "text").count().filter(F.col("count") > 1)
    )
    exact_matches = duplicate_texts.select(
        *block_keys,
        "text",
        F.col("text").alias("other_text"),
        F.lit(0).alias("distance"),
    )
    # Materialize the matches so that Spark knows their size and can drop unmatched rows before the shuffle.
    matches = materialize(
        find_similar_texts(records, block_keys, "text", max_edits).unionByName(
            exact_matches
        )
    )
    renamed = records.withColumnsRenamed({key: "other_key", "text": "other_text"})
    other_records = skew_join(
        renamed, matches, [*block_keys, "other_text"], "left_semi"
    )
    pairs = skew_join(
        skew_join(records, matches, [*block_keys, "text"]),
        other_records,
        [*block_keys, "other_text"],
    )
    return pairs.filter(
        (F.col("distance") > 0) | (F.col(key) < F.col("other_key"))
    ).select(
        *block_keys,
        F.least(key, "other_key").alias(key),
        F.greatest(key, "other_key").alias(f"other_{key}"),
        "distance",
    )
