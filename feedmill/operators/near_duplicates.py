"""Find near-duplicate consumers: different keys with nearly identical names.

Avoids all-pairs comparison, even in large blocks such as mail depots. Two edits affect at most two
segments of a name, so a near match must contain all the other segments, possibly shifted. Those
segments form a join key, and only names that share one are compared, with no false negatives. Based
on Li, Deng, Wang and Feng, "Pass-Join", 2011, with more segments for a more selective key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill import attributes as names
from feedmill.dictionary import Dictionary
from feedmill.functions.columns import ADDRESS_KEY, FeedColumns
from feedmill.functions.sql import array_of
from feedmill.operators.consumers import consumers
from feedmill.operators.grouping import (
    GROUP_SIZE,
    NUM_SALT_BUCKETS,
    with_group_aggregates,
)
from feedmill.workspace import materialize

MAX_EDIT_DISTANCE = 2
NUM_SEGMENTS = 5
SUB_BLOCK_SIZE = 256

# The indices of the two edited segments, and the offset of the text after each.
Alignment = tuple[int, int, int, int]


def find_near_duplicate_consumers(
    delivery_df: DataFrame, dictionary: Dictionary
) -> DataFrame:
    """Pair consumers with the same address, birth year and month, and names within two edits."""
    blocking_cols = ["addr_lnk_key", names.BIRTH_YEAR, names.BIRTH_MONTH]
    attributes = dictionary.pick(names.FIRST_NAME, names.LAST_NAME, *blocking_cols[1:])
    consumers_df = (
        consumers(
            delivery_df, [ADDRESS_KEY, *FeedColumns(delivery_df).converted(attributes)]
        )
        .dropna()
        .select(
            F.col("consumer_key").alias("key"),
            F.struct(*blocking_cols).alias("block"),
            F.lower(F.concat_ws(" ", names.FIRST_NAME, names.LAST_NAME)).alias("name"),
        )
    )
    pairs_df = find_similar_names(consumers_df)
    return pairs_df.select(
        "left_key", "right_key", "block.addr_lnk_key", "edit_distance"
    )


def find_similar_names(
    names_df: DataFrame, part_size: int = SUB_BLOCK_SIZE
) -> DataFrame:
    """Return all ``key`` pairs in a ``block`` whose ``name`` values are within two edits.

    Blocks are salted into sub-blocks of about ``part_size`` rows, so the pairs for a skewed name,
    such as a placeholder used across a mail depot, are spread over many tasks.
    """
    names_df = materialize(names_df, "names")
    # Most rows are in singleton blocks and need no signatures.
    with_block_size_df = with_group_aggregates(
        names_df, "block", "key", block_size=GROUP_SIZE
    )
    salt_expr = f"pmod(xxhash64(key), least(ceil(block_size / {part_size}), {NUM_SALT_BUCKETS})) AS part"
    candidates_df = with_block_size_df.filter("block_size > 1").selectExpr(
        "key", "block", "name", salt_expr
    )
    names_df = materialize(candidates_df, "names")

    salts_col = F.sort_array(F.collect_set("part")).alias("parts")
    distinct_names_df = names_df.groupBy("block", "name").agg(salts_col)
    unshifted_alignments = [
        alignment for alignment in _generate_alignments() if alignment[2:] == (0, 0)
    ]
    shorter_df = _with_signatures(distinct_names_df, unshifted_alignments)
    longer_df = _with_other_prefix(
        _with_signatures(distinct_names_df, _generate_alignments())
    )
    # Force a sort-merge join: Spark underestimates the exploded rows and might broadcast them.
    matches_df = (
        shorter_df.join(longer_df.hint("merge"), ["signature", "block"])
        .filter("length(name) < length(other_name) OR name <= other_name")
        .withColumn(
            "edit_distance", F.levenshtein("name", "other_name", MAX_EDIT_DISTANCE)
        )
        .filter("edit_distance >= 0")
        .drop("signature")
        .distinct()
    )
    return (
        matches_df.withColumn("part", F.explode("parts"))
        .join(names_df, ["block", "name", "part"])
        .withColumn("other_part", F.explode("other_parts"))
        .join(
            _with_other_prefix(names_df).hint("merge"),
            ["block", "other_name", "other_part"],
        )
        .filter("name <> other_name OR key < other_key")
        .selectExpr(
            "least(key, other_key) AS left_key",
            "greatest(key, other_key) AS right_key",
            "block",
            "edit_distance",
        )
    )


def _with_other_prefix(df: DataFrame) -> DataFrame:
    cols_to_prefix = ("key", "name", "part", "parts")
    return df.withColumnsRenamed(
        {column: f"other_{column}" for column in cols_to_prefix}
    )


def _generate_alignments() -> Iterator[Alignment]:
    """Yield each alignment in which two edits turn a name into one of equal or greater length."""
    for first, second in combinations(range(NUM_SEGMENTS), 2):
        for length_diff in range(MAX_EDIT_DISTANCE + 1):
            has_middle_segment = second > first + 1
            for shift in range(length_diff - 1, 2) if has_middle_segment else [0]:
                yield first, second, shift, length_diff


def _with_signatures(names_df: DataFrame, alignments: Iterable[Alignment]) -> DataFrame:
    """For each alignment, hash the text before, between and after the two edited segments."""
    alignments_expr = array_of(f"struct{alignment}" for alignment in alignments)
    original_length = "(length(name) - growth)"

    def substring_expr(start_segment: str, end_segment: str, offset: str) -> str:
        start, end = (
            f"int({original_length} * ({segment}) div {NUM_SEGMENTS})"
            for segment in (start_segment, end_segment)
        )
        return f"substring(name, {start} + {offset} + 1, {end} - {start})"

    unedited_substrings = [
        substring_expr("0", "first", "0"),
        substring_expr("first + 1", "second", "shift"),
        substring_expr("second + 1", str(NUM_SEGMENTS), "growth"),
    ]
    signature_expr = f"xxhash64({original_length}, first, second, {', '.join(unedited_substrings)}) AS signature"
    aligned_df = names_df.selectExpr(
        "*", f"inline({alignments_expr}) AS (first, second, shift, growth)"
    )
    return aligned_df.selectExpr(*names_df.columns, signature_expr)
