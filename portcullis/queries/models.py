"""Jobs that train and apply machine learning models on the request logs."""

from pyspark.sql import DataFrame, SparkSession

from portcullis.models import address_clusters, anomalies, forecast, uri_templates
from portcullis.models.agent_classifier import classify_agents
from portcullis.models.session_classifier import classify_sessions
from portcullis.queries.inputs import all_logs, main_log, resolve_output_folder
from portcullis.sources.logs import read_table
from portcullis.sources.snapshots import SnapshotStore


def session_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a bot classifier on labelled sessions and score every session."""
    store = SnapshotStore(
        spark, f"{resolve_output_folder(spark, out_dir)}/models/session-classifier"
    )
    labels = read_table(spark, data_dir, "session_verdicts")
    return classify_sessions(main_log(spark, data_dir), labels, store)


def agent_category_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a text classifier on the firewall's bot categories and classify every user agent."""
    store = SnapshotStore(
        spark, f"{resolve_output_folder(spark, out_dir)}/models/agent-classifier"
    )
    return classify_agents(main_log(spark, data_dir), store)


def address_behaviour_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster IPs by behaviour and write each cluster's centroid and size."""
    features = address_clusters.address_behaviour(main_log(spark, data_dir))
    clustered = address_clusters.cluster_addresses(features)
    store = SnapshotStore(
        spark, f"{resolve_output_folder(spark, out_dir)}/models/address-clusters"
    )
    store.store(address_clusters.cluster_centres(clustered))
    return clustered.drop("point")


def hourly_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast shopper traffic per country for the log's last 48 hours, using earlier days."""
    return forecast.hourly_traffic_forecast(main_log(spark, data_dir))


def address_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily anomaly score for each IP against a learned baseline."""
    return anomalies.address_anomaly_scores(main_log(spark, data_dir))


def learned_uri_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each site's URL templates from its request paths."""
    return uri_templates.learned_uri_templates(all_logs(spark, data_dir))
