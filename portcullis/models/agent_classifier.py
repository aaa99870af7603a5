"""Classify bot categories from user agent strings, using the firewall's labels for training."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    concat,
    count_if,
    isnull,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
)

from portcullis.functions.aggregates import num_requests
from portcullis.functions.conditions import all_not_null
from portcullis.operators.lineage import checkpoint_measuring
from portcullis.operators.projections import select_once
from portcullis.sources.snapshots import SnapshotStore

logger = logging.getLogger(__name__)

NO_CATEGORY = "none"

# Hold out one in every N user agents for testing.
TEST_EVERY = 5

_WORD = r"\p{Lu}?\p{Ll}+|\p{L}+?(?=\p{Lu}\p{Ll}|\P{L}|\z)"


def labelled_agents(log: DataFrame) -> DataFrame:
    """Return each user agent with its most frequent category as ``label`` and its ``split``."""
    frequency_order = struct(
        isnull("bot_category"), -col("num_requests"), "bot_category"
    )
    split = when(F.min("request_id") % TEST_EVERY == 0, "test").otherwise("train")
    return (
        select_once(log, "user_agent", "bot_category", "request_id")
        .filter(all_not_null("user_agent"))
        .groupBy("user_agent", "bot_category")
        .agg(num_requests(), F.min("request_id").alias("request_id"))
        .groupBy("user_agent")
        .agg(
            coalesce(min_by("bot_category", frequency_order), lit(NO_CATEGORY)).alias(
                "label"
            ),
            split.alias("split"),
        )
    )


def agent_tokens(user_agent: Column) -> Column:
    """Tokenize a user agent into words, including camel case parts, and append a shape token.

    The shape of ``ExampleBot/2.1 (probe)`` is ``AaAa/9.9 (a)``. Similar tools share a shape even
    when their names have nothing in common.
    """
    words = regexp_extract_all(user_agent, lit(_WORD), 0)
    shape = user_agent
    for pattern, symbol in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), (r"\p{N}+", "9")):
        shape = regexp_replace(shape, pattern, symbol)
    return array_append(transform(words, lower), concat(lit("shape "), shape))


def classify_agents(log: DataFrame, model_store: SnapshotStore) -> DataFrame:
    """Train and publish a model, then return each user agent with its ``predicted`` category."""
    agents, num_examples = checkpoint_measuring(
        labelled_agents(log), count_if(col("split") == "train")
    )
    if not num_examples:
        logger.warning("there is no agent to train on")
        return agents.withColumn("predicted", lit(NO_CATEGORY))
    model_store.publish(train(agents.filter(col("split") == "train")).save)
    return predict_categories(agents, model_store)


def train(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts ``label`` from hashed user agent tokens."""
    indexer = StringIndexer(inputCol="label", outputCol="class").fit(train_df)
    regression = LogisticRegression(
        labelCol="class",
        family="multinomial",
        regParam=1e-4,
        standardization=False,
        maxIter=30,
    )
    pipeline = Pipeline(
        stages=[
            HashingTF(
                inputCol="tokens", outputCol="features", numFeatures=2**14, binary=True
            ),
            regression,
            IndexToString(
                inputCol="prediction", outputCol="predicted", labels=indexer.labels
            ),
        ]
    )
    return pipeline.fit(_with_tokens(indexer.transform(train_df)))


def predict_categories(agents: DataFrame, model_store: SnapshotStore) -> DataFrame:
    """Add the ``predicted`` category for each ``user_agent`` using the latest stored model."""
    model = PipelineModel.load(model_store.latest_path())
    return model.transform(_with_tokens(agents)).select(*agents.columns, "predicted")


def _with_tokens(agents: DataFrame) -> DataFrame:
    return agents.withColumn("tokens", agent_tokens(col("user_agent")))
