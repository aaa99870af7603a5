"""Detect benchmark contamination in documents using only built-in DataFrame functions.

Every document shingle is looked up in an inverted index of benchmark shingles. The total weight of
the hits in a document segment is an upper bound on the similarity of any passage in it. Where that
bound reaches the threshold, each passage is scored exactly against the item. The result equals an
exhaustive comparison of all passages and items, regardless of how an item was edited or truncated.

Words are lowercased runs of letters and digits, so matching ignores case, spacing and punctuation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_remove,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    lit,
    log1p,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from portcullis.operators.lineage import checkpoint, checkpoint_measuring
from portcullis.operators.lookups import Lookup

SHINGLE_WORDS = 3

# Shorter items are treated as a single shingle, because their fragments would match by chance.
_MIN_WORDS_TO_SPLIT = 5

# Extend each passage by this many words at both ends to allow for insertions.
_PASSAGE_MARGIN_WORDS = 3

_DECIMALS = 9


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, min_similarity: float = 0.5
) -> DataFrame:
    """Return one row per matching document and item, with the best ``similarity`` and ``passage``.

    ``benchmark`` has the columns ``item_id`` and ``text``. Similarity is the weighted fraction of
    the item's three-word shingles contained in the passage. A shingle found in k of n items has
    the IDF weight ln(1 + n / k), which downweights shared preambles. A passage is as long as the
    item plus three words at each end. Every pair that shares a shingle and reaches
    ``min_similarity`` in some passage is returned.
    ``first_word`` is the zero-based word offset where the item starts. Similarity ties are broken
    by best alignment, then by earliest position.

    ``row_key`` distinguishes different texts with the same ``doc_id``. Duplicate rows in either
    input count once. An item of one to four words matches, with similarity 1, wherever all its
    words appear consecutively. An item with no words, such as a null text, never matches.
    """
    items, metrics = checkpoint_measuring(
        _tokenize_benchmark(benchmark),
        struct(count("*").alias("n"), collect_set("width").alias("widths")),
    )
    widths = sorted(metrics["widths"]) or [SHINGLE_WORDS]
    shingles = Lookup(_weighted_shingles(items, metrics["n"]), ["item"])
    texts = documents.select("doc_id", "text", _row_key())
    unrounded_threshold = min_similarity - 10**-_DECIMALS
    candidates = checkpoint(
        _find_candidate_ranges(texts, shingles.rows, widths, unrounded_threshold)
    )

    candidate_keys = Lookup(candidates.select("row_key").distinct(), ["row_key"])
    tokenized_df = candidate_keys.matching(texts).select(
        "doc_id", "row_key", _words().alias("words")
    )
    segment_start = _passage_start(col("earliest"))
    words = F.slice(
        "words", segment_start + 1, _passage_end(col("latest")) - segment_start
    )
    segments = tokenized_df.join(candidates.hint("merge"), "row_key").withColumns(
        {"words": words, "skipped": segment_start}
    )
    sorted_shingles = sort_array(collect_list(struct("offset", "shingle", "share")))
    item_profiles = shingles.rows.groupBy("item", "item_id").agg(
        sorted_shingles["shingle"].alias("shingles"),
        sorted_shingles["share"].alias("shares"),
    )
    item_profiles = (
        broadcast(item_profiles) if shingles.is_small() else checkpoint(item_profiles)
    )
    return (
        _with_best_match(segments.join(item_profiles, "item"))
        .groupBy("doc_id", "row_key", "item_id")
        .agg(F.max("match").alias("best"))
        .filter(col("best.similarity") >= min_similarity)
        .select(
            "doc_id",
            "item_id",
            "best.similarity",
            (-col("best.earliness")).alias("first_word"),
            "best.passage",
            "row_key",
        )
    )


def flag_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` with a ``contaminated`` flag and the number of matched items.

    ``item_id`` and ``similarity`` describe the best match, with ties broken by the smallest id.
    For a clean document they are null and 0.
    """
    best_item_id = F.min(struct(-col("similarity"), "item_id"))["item_id"]
    leak_summary = leaks.groupBy(struct("doc_id", "row_key").alias("row")).agg(
        count("*").alias("n_items"),
        best_item_id.alias("item_id"),
        F.max("similarity").alias("similarity"),
    )
    keyed_df = documents.select(struct("doc_id", _row_key()).alias("row"))
    return keyed_df.join(leak_summary, "row", "left").select(
        "row.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "item_id",
        zeroifnull("similarity").alias("similarity"),
    )


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the documents that have no match in the output of ``find_leaks``."""
    id_key = zeroifnull("doc_id").alias("id_key")
    contaminated_keys = Lookup(
        leaks.select(id_key, "row_key").distinct(), ["id_key", "row_key"]
    )
    keyed_df = documents.select(id_key, _row_key(), struct("*").alias("row"))
    return contaminated_keys.missing(keyed_df).select("row.*")


def _row_key() -> Column:
    return xxhash64("doc_id", "text").alias("row_key")


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)


def _shingles(words: Column) -> Column:
    starts = sequence(lit(1), greatest(size(words) - col("width") + 1, lit(1)))
    return transform(
        starts, lambda pos: array_join(F.slice(words, pos, col("width")), " ")
    )


def _sum_weights(weights: Column) -> Column:
    return aggregate(weights, lit(0.0), lambda total, weight: total + weight)


def _passage_start(first_word: Column) -> Column:
    return greatest(first_word - _PASSAGE_MARGIN_WORDS, lit(0))


def _passage_end(first_word: Column) -> Column:
    return first_word + col("n_words") + _PASSAGE_MARGIN_WORDS


def _tokenize_benchmark(benchmark: DataFrame) -> DataFrame:
    """Return each non-empty ``item`` with its ``words``, word count and shingle ``width``."""
    n_words = col("n_words")
    width = when(n_words < _MIN_WORDS_TO_SPLIT, n_words).otherwise(SHINGLE_WORDS)
    return (
        benchmark.select("item_id", _words().alias("words"))
        .distinct()
        .withColumns({"item": xxhash64("item_id", "words"), "n_words": size("words")})
        .withColumn("width", width)
        .filter(n_words > 0)
    )


def _weighted_shingles(items: DataFrame, n_items: int) -> DataFrame:
    """Return the ``shingle`` at each item ``offset``, with its normalized IDF weight as ``share``.

    A shingle repeated within an item gets its full weight at the first offset and 0 elsewhere.
    """
    exploded = posexplode(_shingles(col("words"))).alias("offset", "shingle")
    shingles = items.select("*", exploded).drop("words")
    item_counts = shingles.groupBy("shingle").agg(
        count_distinct("item").alias("n_holders")
    )
    is_first = col("offset") == F.min("offset").over(
        Window.partitionBy("item", "shingle")
    )
    weight = when(is_first, log1p(n_items / col("n_holders"))).otherwise(0.0)
    return (
        Lookup(item_counts, ["shingle"])
        .join(shingles)
        .withColumn("share", weight)
        .withColumn(
            "share", col("share") / F.sum("share").over(Window.partitionBy("item"))
        )
    )


def _index(shingles: DataFrame, threshold: float) -> Lookup:
    """Index shingles by ``key``, pruning common ones whose total weight is below ``threshold``.

    The pruned weight is stored in ``assumed`` and added to every upper bound. This causes no false
    negatives, and keeps a shared preamble from producing a hit for every item that starts with it.
    """
    item_window = Window.partitionBy("item")
    cumulative_share = F.sum("share").over(item_window.orderBy("share", "offset"))
    entries = (
        shingles.filter(col("share") > 0)
        .withColumn(
            "is_common", (col("n_holders") > 1) & (cumulative_share < threshold)
        )
        .withColumn(
            "assumed",
            F.sum(col("share") * col("is_common").cast("int")).over(item_window),
        )
        .filter(~col("is_common"))
        .select(
            "item",
            "n_words",
            "width",
            "share",
            "assumed",
            xxhash64("shingle").alias("key"),
        )
    )
    return Lookup(entries, ["key"])


def _find_candidate_ranges(
    texts: DataFrame, shingles: DataFrame, widths: list[int], threshold: float
) -> DataFrame:
    """Return start offset ranges, ``earliest`` to ``latest``, where an item may reach ``threshold``.

    A range is as long as a passage, so each hit contributes to at most two ranges.
    """
    start, n_words = col("start"), col("n_words")
    last_start = size("words") - col("width")
    shingle = concat_ws(" ", F.slice("words", start + 1, col("width")))
    probes = (
        texts.select("row_key", _words().alias("words"))
        .withColumn("width", explode(lit(widths)))
        .withColumn(
            "start", explode(when(last_start >= 0, sequence(lit(0), last_start)))
        )
        .select("row_key", "start", xxhash64(shingle).alias("key"))
    )
    range_size = n_words + 2 * _PASSAGE_MARGIN_WORDS
    start_bounds = (
        _passage_start(start + col("width") - n_words),
        start + _PASSAGE_MARGIN_WORDS,
    )
    range_starts = array_distinct(
        array(*(pos - pos % range_size for pos in start_bounds))
    )
    return (
        _index(shingles, threshold)
        .join(probes)
        .withColumn("earliest", explode(range_starts))
        .groupBy("row_key", "item", "n_words", "width", "earliest")
        .agg((F.sum("share") + F.max("assumed")).alias("bound"))
        .filter(col("bound") >= threshold)
        .withColumn("latest", col("earliest") + range_size - 1)
        .drop("bound")
    )


def _with_best_match(segments: DataFrame) -> DataFrame:
    """Add a ``match`` column with the highest-scoring passage in each segment.

    A segment's ``words`` start at word offset ``skipped`` in the document.
    """

    def slice_passage(
        column: str, first_word: Column, width: Column | int = 1
    ) -> Column:
        start = _passage_start(first_word)
        end = _passage_end(first_word)
        return F.slice(column, start - col("skipped") + 1, end - start - width + 1)

    def find_item_offset(shingle: Column) -> Column:
        return (array_position("shingles", shingle) - 1).cast("int")

    def score_passage(first_word: Column) -> Column:
        matched = array_remove(
            array_distinct(slice_passage("offsets", first_word, col("width"))), -1
        )
        similarity = _sum_weights(
            transform(matched, lambda offset: get("shares", offset))
        )
        unpadded = F.slice("offsets", first_word - col("skipped") + 1, col("n_words"))
        return struct(
            F.round(similarity, _DECIMALS).alias("similarity"),
            size(F.filter(unpadded, lambda offset, pos: offset == pos)).alias(
                "alignment"
            ),
            (-first_word).alias("earliness"),
        )

    passage_text = array_join(slice_passage("words", -col("score.earliness")), " ")
    return (
        segments.withColumn(
            "offsets", transform(_shingles(col("words")), find_item_offset)
        )
        .withColumn(
            "score", array_max(transform(sequence("earliest", "latest"), score_passage))
        )
        .withColumn("match", col("score").withField("passage", passage_text))
    )
