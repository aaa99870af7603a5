"""Preprocessing pipeline that turns raw documents into token ids for training.

Toxic and low-quality documents are filtered out before deduplication, so that the document kept
from each near-duplicate cluster has passed both filters. Documents that contain a benchmark item
are removed next, and the rest are tokenized.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the
``documents``, ``labels`` and ``benchmark`` tables. Any models or statistics are fitted on the
stage's input. All stages but the last only filter rows, and preserve any extra columns. Every stage
accepts empty input; see the operators' docstrings for other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from portcullis.llm import bpe, decontamination, jaccard, quality_rules, toxicity
from portcullis.llm.queries import default_vocabulary, read_table
from portcullis.operators.lineage import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a vote of their nearest labelled neighbours."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source."""
    return quality_rules.drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at a word 5-gram Jaccard threshold of 0.8, keeping each cluster's lowest id."""
    return jaccard.drop_near_duplicates(
        docs, jaccard.JaccardJoinConfig(n=5, threshold=0.8)
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, leaks)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, and flag whether they decode to the original text."""
    original_bytes = coalesce("text", lit("")).cast("binary")
    return (
        bpe.encode_and_decode(docs, default_vocabulary())
        .withColumn("n_tokens", size("token_ids").cast("long"))
        .withColumn("round_trip", col("decoded").eqNullSafe(original_bytes))
        .drop("text", "decoded")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared cluster storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
