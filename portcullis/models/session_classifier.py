"""Detect automated sessions from behavioural features, using verdicts as training labels."""

import logging
import math

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from portcullis.analyses.enrichment import session_requests
from portcullis.analyses.verdicts import latest_verdicts
from portcullis.functions.aggregates import share_if
from portcullis.functions.conditions import (
    is_allowed,
    is_endpoint_request,
    all_not_null,
    is_unlisted_traffic,
)
from portcullis.functions.times import hour_of_day
from portcullis.operators.lineage import checkpoint_measuring
from portcullis.sources.snapshots import SnapshotStore

logger = logging.getLogger(__name__)

# Hold out one in every N verdicts for testing.
TEST_EVERY = 5

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_UNDECIDED_SCORE = 0.5
_EXAMPLES_PER_TASK = 100_000
_RESULT_COLUMNS = ("c_session", "label", "split", "score")


def session_features(log: DataFrame) -> DataFrame:
    """Build a ``features`` array per ``c_session``. The session ID itself is not a feature."""
    indicators: dict[str, Column] = {
        "on_product_page": is_endpoint_request(),
        "on_asset": col("uri").rlike(r"\.(?:css|js|png|jpe?g|gif|svg|ico|woff2?)\z"),
        "posting": col("method") == "POST",
        "referred": all_not_null("referer"),
        "let_in": is_allowed(),
        "unlisted": is_unlisted_traffic(),
        "at_night": hour_of_day("unixtime") < 6,
        "automated_browser": col("signal_automatedbrowser"),
        "no_browser": col("signal_nobrowser"),
        "from_data_center": col("signal_botdatacenter"),
    }
    distinct_fields = ("user_agent", "client_ip", "uri")
    requests = session_requests(
        log,
        "unixtime",
        *(xxhash64(name).alias(name) for name in distinct_fields),
        *(indicator.alias(name) for name, indicator in indicators.items()),
    )
    request_time = col("unixtime").cast("double")
    duration = zeroifnull(F.max(request_time) - F.min(request_time))
    features = (
        count("*"),
        duration,
        duration / count("*"),
        count_distinct("uri") / count("*"),
        *map(count_distinct, distinct_fields),
        *(share_if(col(name)) for name in indicators),
    )
    return requests.groupBy("c_session").agg(array(*features).alias("features"))


def classify_sessions(
    log: DataFrame, verdicts: DataFrame, model_store: SnapshotStore
) -> DataFrame:
    """Train and publish a model, then use the stored model to compute each session's ``score``.

    The ROC AUC on the test split is logged and saved in the model's notes. If there is no training
    data, every score is 0.5.
    """
    split = (
        when(isnull("label"), "unlabelled")
        .when(col("verdict_id") % TEST_EVERY == 0, "test")
        .otherwise("train")
    )
    is_train = col("split") == "train"
    is_test = col("split") == "test"
    sessions, (num_train, num_test) = checkpoint_measuring(
        session_features(log)
        .join(latest_verdicts(verdicts), "c_session", "left")
        .withColumn("split", split),
        array(count_if(is_train), count_if(is_test)),
    )
    if not num_train:
        logger.warning("no session has a verdict to train on")
        return sessions.withColumn("score", lit(_UNDECIDED_SCORE)).select(
            *_RESULT_COLUMNS
        )

    model_store.publish(train(sessions.filter(is_train), num_train).save)
    scored = score_sessions(sessions, model_store)
    if num_test:
        auc = area_under_roc(scored.filter(is_test))
        evaluation_summary = (
            f"area under the ROC curve on {num_test} test sessions: {auc:.3f}"
        )
        logger.info(evaluation_summary)
        model_store.add_note(evaluation_summary)
    return scored.select(*_RESULT_COLUMNS)


def train(train_df: DataFrame, num_examples: int) -> RandomForestClassificationModel:
    """Fit a random forest to sessions with ``features``, a ``label`` and a ``verdict_id``.

    Bootstrap sampling depends on row position, so the data is partitioned and sorted by
    ``verdict_id``. This makes the model independent of session IDs and cluster size.
    """
    label = col("label").cast("double").alias("label", metadata=_BINARY_LABEL_METADATA)
    partitioned_df = (
        train_df.repartition(math.ceil(num_examples / _EXAMPLES_PER_TASK), "verdict_id")
        .sortWithinPartitions("verdict_id")
        .select(array_to_vector(col("features")).alias("vector"), label)
    )
    forest = RandomForestClassifier(
        featuresCol="vector", numTrees=40, maxDepth=5, seed=0
    )
    return forest.fit(partitioned_df)


def score_sessions(sessions: DataFrame, model_store: SnapshotStore) -> DataFrame:
    """Add each session's automation probability as ``score`` using the latest stored model."""
    model = RandomForestClassificationModel.load(model_store.latest_path())
    predictions = model.transform(
        sessions.withColumn("vector", array_to_vector(col("features")))
    )
    return predictions.select(
        *sessions.columns, vector_to_array(col("probability"))[1].alias("score")
    )


def area_under_roc(scored: DataFrame) -> float:
    """Return the ROC AUC: the probability that an automated session scores above a human one."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    return evaluator.evaluate(scored.select("score", col("label").cast("double")))
