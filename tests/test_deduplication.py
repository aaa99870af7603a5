"""Tests for deduplication when there are too many duplicates to broadcast."""

from pyspark.sql.functions import lit

from portcullis.analyses.quality import deduplicate_requests
from portcullis.operators.lookups import BROADCAST_BYTES_SETTING
from portcullis.plans.deduplication import store_deduplicated
from tests.builders import configured, make_df, make_requests
from tests.comparing import assert_results_equal


def test_large_duplicate_set_does_not_shuffle_unique_records(spark, events, out_dir):
    records = make_requests(3000)
    records += [{**record, "day": "2024/01/02"} for record in records[:150]]
    raw_df = make_df(spark, "requests_bc", records).withColumn("site", lit("BC"))
    with configured(spark, {BROADCAST_BYTES_SETTING: "2000"}):
        deduplicated_df = store_deduplicated(raw_df, out_dir)
    shuffle_records_written = sum(
        accumulator["Value"]
        for stage in events("StageCompleted")
        for accumulator in stage["Stage Info"]["Accumulables"]
        if accumulator["Name"] == "internal.metrics.shuffle.write.recordsWritten"
    )
    # Every ID is shuffled once to detect duplicates.
    assert shuffle_records_written < 1.5 * len(records)
    assert_results_equal(deduplicated_df, deduplicate_requests(raw_df))
