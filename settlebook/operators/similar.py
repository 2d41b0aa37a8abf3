"""Fuzzy join of names within an edit distance of two, without a cross join.

Each reference name is split into short segments. Two edits affect at most two segments, so a
misspelt name still contains all the others, shifted by any preceding edits. Both sides therefore
generate signatures by deleting every pair of segments, and an equi-join on these signatures finds
every true match. A signature covers most of the name, so collisions are rare unless names differ
only in a short substring, as numbered outlets do. Such skewed signatures are subdivided by the
exact positions of the two edits within the deleted segments, so only true matches share a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from settlebook.session import get_shuffle_partitions
from settlebook.sources.storage import materialize

MAX_EDITS = 2
PIECE_LENGTH, MIN_PIECES, MAX_PIECES = 3, 8, 24
MAX_NAMES_PER_SIGNATURE = 16

# Possible length changes of the first and second edited segments.
_ZERO_LENGTH_DELTAS = [(0, 0)]
_EDIT_LENGTH_DELTAS = [
    (first, second)
    for first in range(-MAX_EDITS, MAX_EDITS + 1)
    for second in range(-MAX_EDITS, MAX_EDITS + 1)
    if abs(first) + abs(second) <= MAX_EDITS
]

# Bitmask of the characters that occur an odd number of times. One edit flips at most two bits.
_CHAR_PARITY_MASK = (
    "aggregate(split(text, ''), 0L, (bits, c) -> bits ^ shiftleft(1L, ascii(c)))"
)


def _build_deletion_signatures(
    texts: DataFrame, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Hash each text with two segments deleted, for each possible reference name length `size`."""
    deltas_sql = ", ".join(
        f"struct({delta1} as growth1, {delta2} as growth2)"
        for delta1, delta2 in length_deltas
    )
    segment_count_sql = (
        f"least(greatest(size div {PIECE_LENGTH} + 1, {MIN_PIECES}), {MAX_PIECES})"
    )
    # If both edits fall in one segment, any second segment works, so only try the adjacent one.
    last_segment_sql = (
        "if(greatest(abs(growth1), abs(growth2)) > 1, piece1 + 1, pieces - 1)"
    )
    boundaries = {
        "start1": "piece1",
        "end1": "piece1 + 1",
        "start2": "piece2",
        "end2": "piece2 + 1",
    }
    signature_sql = """
        xxhash64(
            size, piece1, piece2,
            left(text, start1),
            substr(text, end1 + growth1 + 1, start2 - end1),
            right(text, size - end2)
        ) as remainder"""
    deleted_segments_sql = """
        substr(text, start1 + 1, end1 + growth1 - start1)
        || substr(text, start2 + growth1 + 1, end2 + growth2 - start2) as taken_out"""
    return (
        texts.toDF("text")
        .distinct()
        .repartition(get_shuffle_partitions(texts.sparkSession))
        .withColumn("odd_letters", expr(_CHAR_PARITY_MASK))
        .selectExpr("*", f"inline(array({deltas_sql}))")
        .withColumn("size", expr("length(text) - growth1 - growth2"))
        .filter("size > 0")
        .withColumn("pieces", expr(segment_count_sql))
        .withColumn("piece1", expr("explode(sequence(0, pieces - 2))"))
        .withColumn(
            "piece2", expr(f"explode(sequence(piece1 + 1, {last_segment_sql}))")
        )
        .withColumns(
            {
                name: expr(f"int(({index}) * size div pieces)")
                for name, index in boundaries.items()
            }
        )
        .filter("end1 + growth1 >= start1 and end2 + growth2 >= start2")
        .selectExpr("text", "odd_letters", signature_sql, deleted_segments_sql)
    )


def _build_join_keys(signatures: DataFrame, skewed_signatures: DataFrame) -> DataFrame:
    """Build join keys from signatures, extending skewed ones with the text two edits leave intact.

    An even position is the gap before a character, where the other text has an insertion. An odd
    position is a character that the other text substitutes or deletes.
    """
    last_position_sql = "2 * length(taken_out)"
    unedited_parts_sql = """
        left(taken_out, place1 div 2),
        substr(taken_out, (place1 + 3) div 2, place2 div 2 - (place1 + 1) div 2),
        substr(taken_out, (place2 + 3) div 2)"""
    return (
        signatures.join(skewed_signatures, "remainder", "left")
        .selectExpr(
            "*",
            f"explode_outer(if(crowded, sequence(0, {last_position_sql}), null)) as place1",
        )
        .selectExpr(
            "*",
            f"explode_outer(sequence(place1 + place1 % 2, {last_position_sql})) as place2",
        )
        .selectExpr(
            "text", "odd_letters", f"xxhash64(remainder, {unedited_parts_sql}) as key"
        )
    )


def find_candidate_pairs(
    input_texts: DataFrame, reference_texts: DataFrame
) -> DataFrame:
    """Return a row per join key shared by an input and a reference text, with no false negatives."""
    lengths_sql = f"explode(sequence(length(text) - {MAX_EDITS}, length(text) + {MAX_EDITS})) as size"
    candidate_lengths = reference_texts.toDF("text").selectExpr(lengths_sql).distinct()
    input_texts = input_texts.toDF("text").join(
        candidate_lengths, expr("length(text) = size"), "left_semi"
    )
    signatures = _build_deletion_signatures(reference_texts, _ZERO_LENGTH_DELTAS)
    is_skewed = expr(f"count(*) > {MAX_NAMES_PER_SIGNATURE} as crowded")
    skewed = signatures.groupBy("remainder").agg(is_skewed).filter("crowded")
    skewed = materialize(skewed, "crowded-remainders")
    probes = _build_join_keys(
        _build_deletion_signatures(input_texts, _EDIT_LENGTH_DELTAS), skewed
    ).toDF("typed", "typed_letters", "key")
    index = _build_join_keys(signatures, skewed).toDF("known", "known_letters", "key")
    # Size estimates ignore the fan-out from explode, so force a sort-merge join to avoid a broadcast.
    return probes.join(index.hint("merge"), "key")


def find_similar_texts(input_texts: DataFrame, reference_texts: DataFrame) -> DataFrame:
    """Return all (`typed`, `known`) pairs with edit `distance` <= 2 from two single-column inputs."""
    key_matches = find_candidate_pairs(input_texts, reference_texts)
    key_matches = key_matches.filter(
        f"bit_count(typed_letters ^ known_letters) <= {2 * MAX_EDITS}"
    )
    # Levenshtein is the most expensive step. Materialize so it runs once per pair, not per key match.
    candidates = materialize(
        key_matches.select("typed", "known").distinct(), "similar-names"
    )
    distance_sql = f"levenshtein(typed, known, {MAX_EDITS}) as distance"
    return candidates.selectExpr("*", distance_sql).filter("distance >= 0")
