"""Set similarity self-join that finds pairs of owners with near-duplicate item sets.

Large sets are only aggregated into arrays in bounded chunks, so there is no limit on set size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from portcullis.operators.lineage import (
    checkpoint,
    materialize,
    materialize_with_metric,
)
from portcullis.operators.lookups import Lookup, rows_per_task
from portcullis.operators.sequences import Sequences
from portcullis.operators.tasks import small_tasks

# Assign several blocks to each task to balance the load.
_BLOCKS_PER_TASK = 8

# Similar sets share at least this many items per group. Any value above 1 avoids false negatives.
_SHARED_PER_GROUP = 4

# The columns that store a set's 512-bit parity bitmap.
_PARITIES = [f"parity{n}" for n in range(8)]

# A set is only split into chunks once it reaches twice this size.
_ITEMS_PER_CHUNK = 2048
_ITEMS_PER_TASK = 8_000_000


def similar_sets(
    owner_items: DataFrame, min_size: int, min_similarity: float
) -> DataFrame:
    """Return all owner pairs whose exact Jaccard similarity is at least ``min_similarity``.

    ``owner_items`` has the columns ``owner`` and ``item``. The result has ``owner_a`` and
    ``owner_b`` (``owner_a < owner_b``), the number of ``shared`` items and the ``similarity``.

    Identical sets are deduplicated first to avoid redundant comparisons. Distinct sets are compared
    only if they share rare items, which causes no false negatives and prevents frequent items from
    generating candidate pairs.
    """
    with small_tasks(owner_items):
        owner_items = checkpoint(owner_items.select("owner", "item").distinct())
        digests = (
            F.hex(bit_xor(xxhash64(lit(seed), "item"))) for seed in ("left", "right")
        )
        owners = checkpoint(
            owner_items.groupBy("owner")
            .agg(concat_ws("-", *digests).alias("digest"), count("*").alias("size"))
            .filter(col("size") >= min_size)
        )
        distinct_sets = materialize(
            owners.groupBy("digest", "size")
            .agg(F.min("owner").alias("owner"), count("*").alias("n"))
            .withColumn("set", monotonically_increasing_id())
        )
        representatives = Lookup(
            distinct_sets.select("owner", "set", "size"), ["owner"]
        )
        items = materialize(
            representatives.join(owner_items).select("set", "size", "item")
        )

        candidates = _find_candidate_pairs(items, min_similarity)
        similar_pairs = materialize(
            _with_shared_items(candidates, items)
            .select(
                "set_a",
                "set_b",
                "shared",
                _similarity(col("shared")).alias("similarity"),
            )
            .filter(col("similarity") >= min_similarity)
        )
    self_pairs = distinct_sets.filter(col("n") > 1).select(
        "set", "set", "size", lit(1.0)
    )
    owners = Lookup(distinct_sets.select("digest", "set"), ["digest"]).join(owners)
    return _expand_to_owner_pairs(
        similar_pairs.union(self_pairs), owners, distinct_sets.select("set", "n")
    )


def _similarity(overlap: Column) -> Column:
    return overlap / (col("size_a") + col("size_b") - overlap)


def _find_candidate_pairs(items: DataFrame, min_similarity: float) -> DataFrame:
    """Return candidate (smaller set, larger set) pairs, a superset of the similar pairs.

    Single-item and paired signatures each find all of a set's matches, so each set probes with the
    type that yields fewer candidates. As more sets draw from the same catalogue, chance collisions
    on one item become common, while collisions on two stay rare. Sets with too little overlap are
    pruned by their parity bitmaps in the join condition, so those pairs are never materialized.
    """
    signatures = materialize(_signatures(items, min_similarity))
    match_counts = signatures.groupBy("signature").agg(
        (count("*") - 1).alias("matches")
    )
    matched = Lookup(match_counts.filter(col("matches") > 0), ["signature"]).join(
        signatures
    )
    index = Lookup(Lookup(_parity_bitmaps(items), ["set"]).join(matched), ["signature"])

    size = col("size")
    overlap_bound = col("reach")
    probes = index.rows.filter(
        col("own") & (overlap_bound / (2 * size - overlap_bound) >= min_similarity)
    )
    savings = F.sum(when(col("paired"), -col("matches")).otherwise(col("matches")))
    signature_types = Lookup(
        probes.groupBy("set").agg((savings > 0).alias("paired")), ["set", "paired"]
    )
    probe_cols = (
        col(name).alias(f"{name}_a") for name in ("set", "size", "reach", *_PARITIES)
    )
    selected_probes = signature_types.matching(probes).select("signature", *probe_cols)

    size_a = col("size_a")
    hamming_distance = sum(
        bit_count(col(name).bitwiseXOR(col(f"{name}_a"))) for name in _PARITIES
    )
    max_overlap = least("reach_a", "reach", (size_a + size - hamming_distance) / 2)
    is_larger = (size_a < size) | ((size_a == size) & (col("set_a") < col("set")))
    can_meet_threshold = max_overlap / (size_a + size - max_overlap) >= min_similarity
    return (
        index.join(selected_probes, "inner", is_larger & can_meet_threshold)
        .select("set_a", "size_a", col("set").alias("set_b"), size.alias("size_b"))
        .distinct()
    )


def _parity_bitmaps(items: DataFrame) -> DataFrame:
    """Build a parity bitmap per set, in which each item toggles one bit.

    The Hamming distance of two bitmaps is at most the size of the sets' symmetric difference.
    """
    position = pmod(F.hash("item"), lit(64 * len(_PARITIES)))
    bit_mask = call_function("shiftleft", lit(1).cast("long"), position % 64)
    words = (
        bit_xor(when(col("word") == n, col("bit")).otherwise(0)).alias(name)
        for n, name in enumerate(_PARITIES)
    )
    item_bits = items.select(
        "set", floor(position / 64).alias("word"), bit_mask.alias("bit")
    )
    return item_bits.groupBy("set").agg(*words)


def _signatures(items: DataFrame, min_similarity: float) -> DataFrame:
    """Hash single and ``paired`` rare items into signatures. Similar sets share one of each type.

    With every set's items sorted by ascending frequency, the first item that two similar sets share
    must start a long enough suffix in both (prefix filtering; Xiao et al., 2008). With all items
    hashed into g groups, two of their first g + 1 shared items must also fall into the same group.
    ``reach`` is an upper bound on the overlap of two sets if this is their first common signature.

    The smaller set determines g, so each set emits signatures for its ``own`` g and for the g of
    any smaller set it could match.
    """
    item_counts = Lookup(
        items.groupBy("item").agg(count("*").alias("holders")), ["item"]
    )
    unranked = item_counts.join(items).withColumn("rank", lit(1))
    ranked = Sequences(unranked, ["set"], ["holders", "item"]).accumulate(rank=F.sum)

    # If a set is too small to form a group, each item is paired with itself.
    size = col("size")
    n_groups = col("groups")
    item_hash = xxhash64("item")
    groups_per_item = min_similarity / _SHARED_PER_GROUP
    min_exp, own_exp = (
        _floor_log2(n * groups_per_item) for n in (floor(size * min_similarity), size)
    )
    suffix_size = size - col("rank") + 1
    paired_overlap_bound = least(size, suffix_size + n_groups)
    group = when(n_groups > 0, pmod(item_hash, n_groups)).otherwise(item_hash)
    group_window = Window.partitionBy("set", "groups", "group").orderBy("rank")
    prefixes = (
        ranked.filter(col("holders") > 1)
        .withColumn("exponent", explode(sequence(min_exp, own_exp)))
        .withColumn("groups", floor(F.pow(2, "exponent")))
        .filter(paired_overlap_bound / size >= min_similarity)
        .withColumn("group", group)
        .withColumn("firsts", collect_list(item_hash).over(group_window))
        .select("*", posexplode("firsts").alias("position", "first"))
    )
    is_single_item = col("position") == F.size("firsts") - 1

    def build_signature(paired: bool, overlap_bound: Column) -> Column:
        signature = xxhash64(lit(paired), "groups", "first", "item").alias("signature")
        return struct(
            lit(paired).alias("paired"), overlap_bound.alias("reach"), signature
        )

    signature_structs = array(
        when(is_single_item, build_signature(False, suffix_size)),
        when(
            ~is_single_item | (n_groups == 0),
            build_signature(True, paired_overlap_bound),
        ),
    )
    is_own = (col("exponent") == own_exp).alias("own")
    signatures = prefixes.select("set", "size", is_own, inline(signature_structs))
    return signatures.filter(col("reach") / size >= min_similarity)


def _floor_log2(number: Column) -> Column:
    """Return ``floor(log2(number))``, or -1 for any number below 1."""
    return greatest(floor(log2(number)), lit(-1))


def _with_shared_items(candidates: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the intersection size of each candidate pair, chunk by chunk.

    The smaller set determines how many chunks both sets are hashed into. The task count scales with
    the number of items shuffled with the pairs, which Spark cannot estimate from the input size.
    """
    pairs, n_shuffled_items = materialize_with_metric(
        candidates, zeroifnull(F.sum("size_a"))
    )
    n_chunks = ceil(F.pow(2, _floor_log2(col("size_a") / _ITEMS_PER_CHUNK)))
    pairs = pairs.withColumn("n_chunks", n_chunks)
    chunk_counts = pairs.select(
        explode(array("set_a", "set_b")).alias("set"), "n_chunks"
    ).distinct()
    chunks = materialize(
        Lookup(chunk_counts, ["set"])
        .join(items)
        .withColumn("chunk", pmod(xxhash64("item"), "n_chunks"))
        .repartition("set", "n_chunks", "chunk")
        .groupBy("set", "n_chunks", "chunk")
        .agg(collect_list(struct("item"))["item"].alias("items"))
    )

    parallelism = items.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(parallelism, n_shuffled_items // _ITEMS_PER_TASK)
    chunk_pairs = pairs.withColumn(
        "chunk", explode(sequence(lit(0), col("n_chunks") - 1))
    )
    for side in "ab":
        keys = [f"set_{side}", "n_chunks", "chunk"]
        build_side = chunks.toDF(*keys, f"items_{side}").repartition(n_tasks, *keys)
        # A shuffle hash join keeps only the chunks in memory and streams the pairs without a sort.
        chunk_pairs = chunk_pairs.repartition(n_tasks, *keys).join(
            build_side.hint("shuffle_hash"), keys
        )
    overlap = F.size(array_intersect("items_a", "items_b"))
    return chunk_pairs.groupBy(*candidates.columns).agg(F.sum(overlap).alias("shared"))


def _expand_to_owner_pairs(
    set_pairs: DataFrame, owners: DataFrame, owner_counts: DataFrame
) -> DataFrame:
    """Expand set pairs into one result row per pair of owners.

    A few owners can fan out into many pairs, which Spark cannot estimate from the input size. The
    owners of one set are therefore hashed into blocks with bounded output, and the owners of the
    other set are replicated to every block.
    """
    spark = owners.sparkSession
    counts = Lookup(owner_counts, ["set"])
    for side in "ab":
        with_counts = counts.join(set_pairs.withColumn("set", col(f"set_{side}")))
        set_pairs = with_counts.withColumnRenamed("n", f"n_{side}").drop("set")
    n_pairs = col("n_a") * col("n_b")
    pairs_per_task = rows_per_task(owners)
    n_blocks = least("n_a", ceil(_BLOCKS_PER_TASK * n_pairs / pairs_per_task))
    lookup_a = Lookup(
        set_pairs.withColumn("n_blocks", n_blocks), ["set_a"], weight=n_pairs
    )
    lookup_b = Lookup(lookup_a.rows.select("set_a", "set_b", "n_blocks"), ["set_b"])

    owners_a, owners_b = (
        lookup.join(owners.select("owner", "set").toDF(f"owner_{side}", f"set_{side}"))
        for lookup, side in ((lookup_a, "a"), (lookup_b, "b"))
    )
    owners_a = owners_a.withColumn("block", pmod(xxhash64("owner_a"), "n_blocks"))
    owners_b = owners_b.withColumn(
        "block", explode(sequence(lit(0), col("n_blocks") - 1))
    )
    n_tasks = max(
        spark.sparkContext.defaultParallelism, lookup_a.total // pairs_per_task
    )
    task_id = pmod(col("block") + F.hash("set_a", "set_b"), n_tasks).cast("int")
    owners_a, owners_b = (
        df.withColumn("task", task_id).repartitionById(n_tasks, "task")
        for df in (owners_a, owners_b)
    )
    pairs = owners_a.join(owners_b, ["set_a", "set_b", "block", "task"])
    is_unique_pair = (col("set_a") != col("set_b")) | (col("owner_a") < col("owner_b"))
    return pairs.filter(is_unique_pair).select(
        least("owner_a", "owner_b").alias("owner_a"),
        greatest("owner_a", "owner_b").alias("owner_b"),
        "shared",
        "similarity",
    )
