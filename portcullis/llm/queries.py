"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and processes all of ``documents``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    to_json,
    zeroifnull,
)

from portcullis.llm import (
    bpe,
    cotraining,
    decontamination,
    jaccard,
    language,
    licenses,
    quality_rules,
    sharding,
    token_files,
    toxicity,
)
from portcullis.operators.lineage import new_scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50k byte-level BPE vocabulary. The directory defaults to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.from_file(
        _tokenizer_file(tokenizer_dir, "byte_bpe_50k.tiktoken")
    )


def ngram_jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose three-word shingles have a Jaccard similarity of 0.9 or more."""
    documents = read_table(spark, data_dir, "documents")
    config = jaccard.JaccardJoinConfig(n=3, threshold=0.9)
    return jaccard.near_duplicate_groups(documents, config).drop("n_rows")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 16 shards of similar byte size, co-locating identical texts."""
    sharded = sharding.shard_documents(
        read_table(spark, data_dir, "documents"), n_shards=16
    )
    return sharded.select(
        "doc_id",
        sharding.document_size().alias("size"),
        zeroifnull(crc32(col("text").cast("binary"))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every text, and return digests of its token ids and decoded bytes."""
    documents = read_table(spark, data_dir, "documents")
    ids_as_text = concat_ws(" ", col("token_ids").cast("array<string>"))
    return bpe.encode_and_decode(documents, default_vocabulary(tokenizer_dir)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_as_text, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def adaptive_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against quality limits fitted on its language and source."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    return quality_rules.evaluate_quality(documents).drop("text", "lang", "source")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, and identify the match."""
    documents = read_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(
        documents, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.flag_contaminated(documents, leaks)


def range_coded_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to range-coded files, then read them back and summarize each document."""
    output_path = out_dir or new_scratch_path(spark)
    tokenizer = _tokenizer_file(tokenizer_dir, "byte_bpe_50k.json")
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), output_path, tokenizer
    )
    return token_files.read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", crc32("token_bytes").alias("ids_crc32")
    )


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents, and predict on all of them."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    model = language.fit_languages(documents.filter(~held_out))
    return language.identify_languages(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's license notices, and locate the most restrictive one."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id",
        size("licenses").alias("n_notices"),
        licenses.most_restrictive_match(col("licenses")).alias("match"),
    ).select("doc_id", "n_notices", "match.*")


def nearest_example_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on 80% of the labels, and score every document."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(5, 0)
    model = toxicity.fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        to_json("evidence").alias("evidence"),
    )


def cotrained_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-train a quality classifier on 80% of the labels, and score every document."""
    held_out = _in_fold(5, 0)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scores = cotraining.cotrained_scores(
        read_table(spark, data_dir, "documents"), labels
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        *cotraining.SCORES,
        (col("score") >= 0.5).alias("kept"),
    )


def _tokenizer_file(tokenizer_dir: str | None, filename: str) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            "pass the folder of the tokenizer files, or name it in TOKENIZER_DIR"
        )
    return os.path.join(tokenizer_dir, filename)


def _in_fold(n_folds: int, fold: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
