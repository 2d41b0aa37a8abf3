"""Remove exact and near-duplicate lines across a corpus in pure Spark SQL.

Each line is normalized to lowercase alphanumeric words. Two lines match if their word-level edit
distance is small enough. Only the first occurrence in each connected component is kept.

An edit changes at most q of a line's q-word shingles, so matching lines share a known minimum
number of shingles (count filtering, Gravano et al., 2001). Grouping by shingle gives co-occurrence
counts, and only pairs that reach the minimum are compared. Frequent shingles generate no pairs, but
count as shared with every line. Lines that could match on frequent shingles alone, such as those
around a widely quoted passage, are joined on their rarest words instead (prefix filtering,
Chaudhuri et al., 2006). Neither filter produces false negatives.
"""

from __future__ import annotations

from functools import partial
from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    decode,
    explode,
    first,
    lag,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from settlebook.llm.components import (
    cross_group_pairs,
    distinct_pairs,
    mixed_buckets,
    find_component_roots,
    with_contents,
    merge_components,
)
from settlebook.llm.frames import (
    DOC_KEY,
    nest_documents,
    select_keyed_texts,
    aggregate_per_key,
    stored,
    materialize_and_clean_up,
)
from settlebook.llm.packing import packed_counts, packing_conf, group_shared_hashes
from settlebook.operators.repeats import split_duplicates
from settlebook.session import configured
from settlebook.sources.storage import working_tables
from settlebook.streaming.runner import prefilter_by_keys

_DIGEST = ["digest_low", "digest_high"]
_WORD_CODES = 2**20
_ASCII_ALPHANUMERICS = ascii_lowercase + digits
_WORD_CHAR_CLASS = r"\p{L}\p{M}\p{N}"

# Performance tuning only: these affect the number of comparisons, never which lines match.
_MAX_SHINGLE_WIDTH = 4
_SHINGLES_PER_CHUNK = 8
_SIZE_RADIX = 2048
_WORD_BYTES = 7
_FREQUENCY_SAMPLE_LINES = 50_000
_SAMPLING_INTERVAL = 256
_LARGE_BUCKET_ROWS = 16
_CHAIN_ROWS = 500
_SKETCH = [f"sketch_{part}" for part in range(6)]

# Lines and co-occurrences share disk space with the largest shuffle and are read by small tasks.
_PARQUET_WRITE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(2**21),
}

# Most stages process few rows, so launching a task per core would cost more than the work itself.
_COALESCE_BY_SIZE_CONF = {
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}
_SCAN_BY_SIZE_CONF = {
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "256k",
}

# Hash join small partitions to avoid a sort. Keys rarely repeat, so the two-level aggregate
# hash map only adds overhead.
_HASH_OPERATOR_CONF = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "8m",
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}


def dedup_lines(docs: DataFrame, *, min_percent: int = 80) -> DataFrame:
    """Return `doc_id`, deduplicated `text`, `n_lines` and 0-based `removed` line numbers per row.

    Lines match if their word-level edit similarity, 1 - edits / words in the longer line, is at
    least `min_percent`. The first occurrence is kept, ordered by `doc_id` (nulls last) and then
    line number. Lines with no words are always kept, as are null and empty texts. Duplicate rows
    get the same result, and other columns are ignored.
    """
    n_newlines = F.expr(
        "octet_length(doc.text) - octet_length(replace(doc.text, '\\n'))"
    )
    return _remove_duplicate_lines(docs.select("doc_id", "text"), min_percent).select(
        "doc.doc_id",
        "text",
        coalesce("n_split", n_newlines + 1, lit(0)).cast("long").alias("n_lines"),
        "removed",
    )


def drop_repeated_lines(docs: DataFrame, *, min_percent: int = 80) -> DataFrame:
    """Return `docs` with text deduplicated as in `dedup_lines`, dropping rows this makes blank."""
    deduped = _remove_duplicate_lines(docs, min_percent)
    retained_docs = deduped.filter((F.size("removed") == 0) | col("text").rlike(r"\S"))
    return retained_docs.withColumn(
        "doc", col("doc").withField("text", col("text"))
    ).select("doc.*")


def _remove_duplicate_lines(docs: DataFrame, min_percent: int) -> DataFrame:
    """Return each nested `doc` with its deduplicated `text` and `removed` line numbers.

    Only documents with removed lines are split. For those, `n_split` is the original line count.
    """
    if not 1 <= min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    with configured(docs.sparkSession, _COALESCE_BY_SIZE_CONF | _HASH_OPERATOR_CONF):
        duplicate_lines = materialize_and_clean_up(
            partial(_find_duplicate_lines, docs, min_percent), "removed"
        )
    lines = when(col("removed").isNotNull(), split("doc.text", "\n"))
    retained_indices = "array_except(sequence(0, size(lines) - 1), removed)"
    deduped_text = (
        f"array_join(transform({retained_indices}, number -> lines[number]), '\\n')"
    )
    return (
        nest_documents(docs)
        .join(duplicate_lines, DOC_KEY, "left")
        .withColumn("lines", explode(array(lines)))
        .selectExpr(
            "doc",
            f"if(removed is null, doc.text, {deduped_text}) as text",
            "if(removed is null, null, size(lines)) as n_split",
            "coalesce(removed, array()) as removed",
        )
    )


def _find_duplicate_lines(docs: DataFrame, min_percent: int) -> DataFrame:
    """Return each document's `removed` line numbers: lines that are not first in their cluster."""
    with configured(docs.sparkSession, _PARQUET_WRITE_CONF):
        exact_duplicates, nodes = _distinct_lines(docs)
    roots = materialize_and_clean_up(
        partial(_cluster_lines, nodes, min_percent), "roots"
    )
    clusters = roots.union(roots.select("root", "root").distinct())
    locations = prefilter_by_keys(nodes.select("node", "place"), clusters, "node")
    clustered = stored(locations.join(clusters.hint("merge"), "node"), "linked")
    with_first = clustered.join(
        aggregate_per_key(clustered, ["root"], F.min("place").alias("first")), "root"
    )
    duplicates = exact_duplicates.union(
        with_first.filter("place <> first").select("place")
    ).select("place.*")
    return duplicates.groupBy(*DOC_KEY).agg(
        sort_array(collect_set("number")).alias("removed")
    )


def _distinct_lines(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each exact duplicate's `place`, and the first occurrences from `_tokenize_lines`."""
    lines = _compact_node_ids(stored(_tokenize_lines(docs), "lines"))
    unique_lines, candidates = split_duplicates(
        lines, _DIGEST[0], partial(stored, label="repeated")
    )
    first_occurrences = candidates.groupBy(*_DIGEST).agg(
        *(F.min(name).alias(name) for name in ("node", "place")),
        *(first(name).alias(name) for name in ("bytes", "words", "sampled")),
    )
    first_occurrences = stored(first_occurrences, "firsts")
    with_first = candidates.join(
        first_occurrences.selectExpr(*_DIGEST, "place as first"), _DIGEST
    )
    return with_first.filter("place <> first").select(
        "place"
    ), unique_lines.unionByName(first_occurrences)


def _tokenize_lines(docs: DataFrame) -> DataFrame:
    """Return the `node` id, `place`, `words`, digest and `bytes` of each line containing a word.

    A small sample of lines also stores its words in `sampled`, so sampling need not scan `words`.
    """
    numbered_lines = posexplode(split(lower("text"), "\n")).alias("number", "line")
    # Wrapping a value in explode(array(...)) evaluates it once, not once per line or reference.
    lines = select_keyed_texts(docs).withColumn("version", explode(array("version")))
    lines = lines.select(*DOC_KEY, numbered_lines)
    lines = lines.withColumn("plain", explode(array(_strip_word_punctuation("line"))))
    lines = lines.withColumn("words", explode(array(_words("plain")))).filter(
        "words <> ''"
    )
    return lines.select(
        monotonically_increasing_id().alias("node"),
        struct(*DOC_KEY, "number").alias("place"),
        *(
            xxhash64(lit(seed), "words").alias(name)
            for seed, name in enumerate(_DIGEST)
        ),
        octet_length("words").alias("bytes"),
        "words",
    ).withColumn(
        "sampled", F.expr(f"if({_DIGEST[1]} % {_SAMPLING_INTERVAL} = 0, words, null)")
    )


def _compact_node_ids(lines: DataFrame) -> DataFrame:
    """Shrink the gaps in node ids between partitions so that the ids fit in fewer bits."""
    partition_id = shiftright("node", 33)
    row_index = col("node") % 2**33
    max_partition_rows = (lines.agg(F.max(row_index)).first()[0] or 0) + 1
    return lines.withColumn("node", partition_id * max_partition_rows + row_index)


def _cluster_lines(nodes: DataFrame, min_percent: int) -> DataFrame:
    """Return the connected components of matching `nodes`, as in `find_component_roots`."""
    pairs, hot_nodes = _find_candidates(nodes, min_percent)
    candidate_nodes = pairs.selectExpr("explode(array(a, b)) as node").union(hot_nodes)
    with working_tables() as persist:
        encoded_lines = _semi_join_nodes(
            nodes.select("node", "words"), candidate_nodes
        ).select("node", _word_codes("words"))
        encoded_lines = stored(encoded_lines, "variants", persist)
        hot_lines = stored(_semi_join_nodes(encoded_lines, hot_nodes), "crowd")
        prefix_index = stored(
            _by_rarest_words(hot_lines, min_percent), "members", persist
        )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return _filter_similar_pairs(with_contents(pairs, encoded_lines), min_percent)

    prune_pairs = partial(_filter_by_overlap_bound, min_percent=min_percent)
    with configured(nodes.sparkSession, _SCAN_BY_SIZE_CONF):
        roots = find_component_roots(
            verify_pairs(pairs.union(prune_pairs(_adjacent_pairs(prefix_index))))
        )
        unresolved = materialize_and_clean_up(
            partial(mixed_buckets, prefix_index, roots), "members"
        )
        remaining_pairs = cross_group_pairs(
            unresolved, unresolved.filter("not in_main")
        )
        return merge_components(roots, verify_pairs(prune_pairs(remaining_pairs)))


def _filter_similar_pairs(pairs: DataFrame, min_percent: int) -> DataFrame:
    """Return the node pairs (`a`, `b`) whose word codes meet the edit similarity threshold.

    Levenshtein distance is skipped when few positions differ or too many words are missing.
    Otherwise it is computed after trimming the common prefix and suffix.
    """

    def elementwise_equal_sql(a: str, b: str) -> str:
        return f"zip_with({a}, {b}, (x, y) -> x <=> y)"

    def trim_and_encode(codes: str) -> Column:
        return _codes_to_string(
            F.expr(f"slice({codes}, head + 1, size({codes}) - head - tail)")
        )

    sizes = "size(a_content), size(b_content)"
    reversed_equal = elementwise_equal_sql("reverse(a_content)", "reverse(b_content)")
    column_exprs = {
        "allowed": f"int({100 - min_percent}L * greatest({sizes}) div 100)",
        "same": elementwise_equal_sql("a_content", "b_content"),
        "near": "size(array_remove(same, true)) <= allowed",
        "far": "not near and size(array_except(a_content, b_content)) > allowed",
        "head": "int(array_position(same, false)) - 1",
        "tail": f"if(near, 0, least(int(array_position({reversed_equal}, false)) - 1, shorter - head))",
    }
    pairs = pairs.withColumn("shorter", F.expr(f"least({sizes})"))
    for name, expr in column_exprs.items():
        pairs = pairs.withColumn(name, explode(array(F.expr(expr))))
    edit_distance = call_function(
        "levenshtein", *map(trim_and_encode, ("a_content", "b_content")), "allowed"
    )
    return (
        pairs.filter("not far")
        .filter(col("near") | (edit_distance >= 0))
        .select("a", "b")
    )


def _shingle_width(min_percent: int) -> int:
    """Return a width in words small enough that the allowed edits cannot change every shingle."""
    return min(_MAX_SHINGLE_WIDTH, 99 // max(1, 100 - min_percent))


def _shingle_padding(width: int) -> int:
    """Return the minimum padding per line end that ensures matching lines share a shingle.

    Shingles that are mostly padding are common to unrelated lines and would only add work.
    """
    return width // 2


def _min_shared_shingles_sql(size: str, min_percent: int) -> str:
    """Return SQL for the minimum shingle overlap of a `size`-word line with a match of any size."""
    width = _shingle_width(min_percent)
    extra_shingles = 2 * _shingle_padding(width) - width + 1
    return (
        f"({size} + {extra_shingles} - {width * (100 - min_percent)}L * {size} div 100)"
    )


def _find_candidates(nodes: DataFrame, min_percent: int) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs (`a`, `b`) and hot nodes, which could match on hot shingles alone.

    Any match missing from the candidate pairs is between two hot nodes.
    """
    spark = nodes.sparkSession
    totals = nodes.selectExpr("count(*)", "max(node)", "sum(bytes)")
    n_nodes, max_node, n_bytes = (total or 1 for total in totals.first())
    n_shingles = n_bytes // _WORD_BYTES
    line_bits = (max_node * _SIZE_RADIX).bit_length()
    sizes = f"(a % {_SIZE_RADIX})", f"(b % {_SIZE_RADIX})"
    a_min_overlap, b_min_overlap, pair_min_overlap = (
        _min_shared_shingles_sql(size, min_percent)
        for size in (*sizes, f"greatest({', '.join(sizes)})")
    )
    with working_tables() as persist:
        shingles = _line_shingles(nodes, min_percent).join(
            _find_hot_shingles(nodes, n_nodes, min_percent), "hash", "left"
        )
        shingles = shingles.selectExpr(
            "if(count is null, hash, null) as hash", "line as member"
        )
        groups = group_shared_hashes(shingles, n_shingles, line_bits)
        with configured(spark, packing_conf(spark, n_shingles) | _PARQUET_WRITE_CONF):
            cooccurrences = stored(
                _sharing_a_run(groups, line_bits, min_percent), "meetings"
            )
        n_cooccurrences = cooccurrences.count()
        with configured(spark, packing_conf(spark, n_cooccurrences)):
            hot_counts = stored(
                packed_counts(cooccurrences.filter("b is null"), "a", n_cooccurrences),
                "crowding",
            )
        # A pair's co-occurrences are spread across tasks, so map-side aggregation would not help.
        pairs = (
            cooccurrences.filter("b is not null")
            .repartition("a")
            .groupBy("a", "b")
            .count()
        )
        for side in "ab":
            side_hot_counts = hot_counts.toDF(side, f"{side}_in_crowds").hint("merge")
            pairs = pairs.join(side_hot_counts, side, "left").fillna(
                0, f"{side}_in_crowds"
            )
            pairs = pairs.filter(f"count + {side}_in_crowds >= {pair_min_overlap}")
        pairs = pairs.filter(
            f"a_in_crowds < {a_min_overlap} or b_in_crowds < {b_min_overlap}"
        )
        pairs = pairs.selectExpr(
            *(f"{side} div {_SIZE_RADIX} as {side}" for side in "ab")
        )
        hot_nodes = hot_counts.filter(f"count >= {a_min_overlap}").selectExpr(
            f"a div {_SIZE_RADIX} as node"
        )
        return stored(pairs, "pairs", persist), persist(hot_nodes, "many")


def _find_hot_shingles(nodes: DataFrame, n_nodes: int, min_percent: int) -> DataFrame:
    """Return the `hash` and `count` of shingles frequent enough in a sample to skip grouping."""
    sample = nodes.filter("sampled is not null").selectExpr("node", "sampled as words")
    sample = sample.sample(
        min(1.0, _FREQUENCY_SAMPLE_LINES * _SAMPLING_INTERVAL / n_nodes), seed=0
    )
    aggregates = count("*").alias("count"), F.expr("min(line) < max(line) as shared")
    shingle_counts = (
        _line_shingles(sample, min_percent).groupBy("hash").agg(*aggregates)
    )
    return broadcast(
        stored(shingle_counts.filter(f"shared and count > {_LARGE_BUCKET_ROWS}"), "hot")
    )


def _line_shingles(nodes: DataFrame, min_percent: int) -> DataFrame:
    """Return the `hash` of each shingle, with padding, for lines long enough to match another.

    To keep this large table narrow, `line` packs the node id with its word count, capped to fit.
    Capping is safe because it only lowers the required shingle overlap.
    Adjacent shingles are generated in chunks to reuse their word hashes.
    """
    width = _shingle_width(min_percent)
    padding = f"'{' ' * _shingle_padding(width)}'"
    padded = (
        f"explode(array(split(concat({padding}, words, {padding}), ' '))) as padded"
    )
    size = f"(size(padded) - {2 * _shingle_padding(width)})"
    n_shingles = f"size(padded) - {width - 1}"
    packed_line = f"node * {_SIZE_RADIX} + least({size}, {_SIZE_RADIX - 1}) as line"
    word_columns = [
        f"word_{offset}" for offset in range(_SHINGLES_PER_CHUNK + width - 1)
    ]
    word_hashes = (
        f"xxhash64(get(padded, at + {offset})) as {word}"
        for offset, word in enumerate(word_columns)
    )
    shingle_hashes = (
        " ^ ".join(
            f"shiftleft({word}, {offset})"
            for offset, word in enumerate(word_columns[start : start + width])
        )
        for start in range(_SHINGLES_PER_CHUNK)
    )
    return (
        nodes.selectExpr("node", padded)
        .filter(f"{100 - min_percent}L * {size} >= {min_percent}")
        .selectExpr(
            packed_line,
            "padded",
            f"explode(sequence(0, {n_shingles} - 1, {_SHINGLES_PER_CHUNK})) as at",
        )
        .selectExpr("line", f"{n_shingles} - at as remaining", *word_hashes)
        .selectExpr(
            "line",
            "remaining",
            f"posexplode(array({', '.join(shingle_hashes)})) as (step, hash)",
        )
        .filter("step < remaining")
        .selectExpr("xxhash64(hash) as hash", "line")
    )


def _sharing_a_run(groups: DataFrame, line_bits: int, min_percent: int) -> DataFrame:
    """Return a row per co-occurrence of similar-length lines `a` and `b` in the shingle `groups`.

    Hot shingles produce rows with a null `b` instead of pairs. A line that repeats a shingle counts
    once toward the group size, but co-occurs with the other lines once per repeat.
    """
    distinct_members = (
        "explode(array(if(apart, null, array_distinct(entries)))) as others"
    )
    small_group_members = (
        f"if(size(others) > {_LARGE_BUCKET_ROWS}, null, others) as others"
    )
    sizes = f"a % {_SIZE_RADIX}, b % {_SIZE_RADIX}"
    length_filter = f"100 * least({sizes}) >= {min_percent} * greatest({sizes})"
    return (
        groups.selectExpr("entries", distinct_members)
        .selectExpr(small_group_members, "explode(entries) as a")
        .selectExpr("a", "explode_outer(others) as b")
        .selectExpr(*(f"{side} & {2**line_bits - 1}L as {side}" for side in "ab"))
        .filter(f"b is null or a < b and {length_filter}")
    )


def _filter_by_overlap_bound(pairs: DataFrame, min_percent: int) -> DataFrame:
    """Return node pairs for the `_by_rarest_words` rows `a` and `b` that may share enough words."""
    min_overlap = f"{min_percent}L * greatest(a.size, b.size)"
    pairs = pairs.filter(f"100L * least(a.rest, b.rest) >= {min_overlap}")
    for side, other_side in ("ab", "ba"):
        n_missing = " + ".join(
            f"bit_count({side}.{part} & ~{other_side}.{part})" for part in _SKETCH
        )
        pairs = pairs.filter(f"100L * ({side}.size - ({n_missing})) >= {min_overlap}")
    return distinct_pairs(pairs)


def _by_rarest_words(nodes: DataFrame, min_percent: int) -> DataFrame:
    """Build a prefix filter index with a `bucket` for each of a `node`'s rarest words.

    The prefix is one word longer than the number of the line's `size` words a match may lack.
    `rest` counts the words from the bucket word onward, which bounds the overlap with any line
    that shares no rarer word. Each word sets one bit in `_SKETCH`, so a bit missing from another
    line's sketch implies a missing word.
    """
    words = nodes.selectExpr("node", "explode(codes) as bucket")
    # Safe to broadcast: there are at most `_WORD_CODES` rows, regardless of corpus size.
    word_counts = broadcast(words.groupBy("bucket").count().filter("count > 1"))
    rank = F.expr(f"coalesce(count, 0) * {_WORD_CODES} + bucket")
    sketch_template = f"bit_or(if(bucket div 64 % {len(_SKETCH)} = {{}}, shiftleft(1L, bucket % 64), 0L))"
    sketch_columns = (
        F.expr(sketch_template.format(part)).alias(name)
        for part, name in enumerate(_SKETCH)
    )
    return (
        words.join(word_counts, "bucket", "left")
        .groupBy("node")
        .agg(sort_array(collect_list(rank)).alias("ranks"))
        .selectExpr("*", "size(ranks) as size", "posexplode(ranks) as (at, rank)")
        .filter(f"rank >= {_WORD_CODES} and not rank <=> get(ranks, at - 1)")
        .selectExpr(
            "node", "size", "size - at as rest", f"int(rank % {_WORD_CODES}) as bucket"
        )
        .filter(f"100L * rest >= {min_percent}L * size")
        .join(words.groupBy("node").agg(*sketch_columns), "node")
    )


def _adjacent_pairs(members: DataFrame) -> DataFrame:
    """Pair each bucket member `a` with its predecessor `b`, which connects most of a cluster.

    Large buckets are salted into chains. A line's salt is computed independently for each bucket.
    """
    bucket_sizes = aggregate_per_key(
        members, ["bucket"], count("*").alias("crowd")
    ).filter("crowd > 1")
    salt = F.expr(f"pmod(xxhash64(bucket, node), crowd div {_CHAIN_ROWS} + 1)")
    # Without repartitioning after the join, the window would run all a bucket's chains in one task.
    salted = (
        members.join(bucket_sizes, "bucket")
        .withColumn("chain", salt)
        .repartition("bucket", "chain")
    )
    chain_window = Window.partitionBy("bucket", "chain").orderBy("size", "node")
    member = struct("node", "size", "rest", *_SKETCH)
    return salted.select(member.alias("a"), lag(member).over(chain_window).alias("b"))


def _semi_join_nodes(nodes: DataFrame, members: DataFrame) -> DataFrame:
    # The set of node ids grows with the corpus, so it is never broadcast.
    node_ids = stored(members.select("node").distinct(), "wanted")
    return prefilter_by_keys(nodes, node_ids, "node").join(
        node_ids.hint("merge"), "node", "left_semi"
    )


def _word_codes(words: str) -> Column:
    """Hash each word in the output of `_words` to an integer code below `_WORD_CODES`."""
    code = f"int(xxhash64(word) & {_WORD_CODES - 1})"
    return F.expr(f"transform(split({words}, ' '), word -> {code}) as codes")


def _codes_to_string(codes: Column) -> Column:
    """Encode each word code as one Unicode character, so that edit distance counts words."""

    def to_surrogate_pair(code: Column) -> Column:
        return F.hex(shiftright(code, 10) * (2**16 - 2**10) + code + 0xD800DC00)

    return decode(
        unhex(array_join(transform(codes, to_surrogate_pair), "")), "UTF-16BE"
    )


def _strip_word_punctuation(line: str) -> Column:
    """Strip trailing commas and periods from the words in a line."""
    return F.expr(f"replace(replace(concat({line}, ' '), ', ', ' '), '. ', ' ')")


def _words(line: str) -> Column:
    """Normalize a line to alphanumeric words separated by single spaces.

    Most lines already have this form after `_strip_word_punctuation` and skip the replacement.
    """
    ascii_pattern = f"(?>[ {_ASCII_ALPHANUMERICS}]*)"
    is_space_delimited = col(line).rlike(
        rf"\A{ascii_pattern}(?:[{_WORD_CHAR_CLASS}]++{ascii_pattern})*+\z"
    )
    normalized = regexp_replace(
        line, f"[^[{_ASCII_ALPHANUMERICS}][{_WORD_CHAR_CLASS}]]+", " "
    )
    return trim(
        when(is_space_delimited & ~col(line).contains("  "), col(line)).otherwise(
            normalized
        )
    )
