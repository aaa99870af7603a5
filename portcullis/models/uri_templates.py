"""Learning URL templates such as ``/guide/{number}/{name}`` from the requested paths."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    lit,
    min_by,
    posexplode,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    when,
)

from portcullis.functions.aggregates import num_requests, total
from portcullis.functions.conditions import all_not_null
from portcullis.operators.lineage import checkpoint
from portcullis.operators.lookups import Lookup

MIN_NAME_SHARE = 0.08

_NUMBER = r"\A[0-9]+\z"
_HEX_ID = r"\A(?=.*[0-9])[0-9a-fA-F-]{8,}\z"
_EXTENSION = r"\.[A-Za-z][A-Za-z0-9]{0,4}\z"


def path_templates(
    log: DataFrame,
    min_name_share: float = MIN_NAME_SHARE,
    min_section_share: float = 1e-4,
) -> DataFrame:
    """Return each site's distinct paths with their ``template`` and request count.

    As in the Drain log parser (He et al., 2017), paths are grouped by section (first segment) and
    depth. Numbers and hexadecimal IDs are always variables. A name stays literal if it accounts for
    at least ``min_name_share`` of the requests at its position. Only rarer names become variables,
    so outlier paths cannot mask a high-traffic page. Sections with less than ``min_section_share``
    of the site's requests, such as scanner probes, are merged into one group.
    """
    segments = _path_segments(log, min_section_share)
    position_keys = ["site", "section", "depth", "position"]
    segment_counts = segments.groupBy(*position_keys, "segment").agg(
        total("num_requests")
    )
    literal_names = (
        Lookup(
            segments.groupBy(*position_keys).agg(
                F.sum("num_requests").alias("slot_requests")
            ),
            position_keys,
        )
        .join(segment_counts)
        .filter(col("num_requests") >= min_name_share * col("slot_requests"))
    )
    segment = col("segment")
    is_variable = ~col("is_literal") & ~segment.isin("{number}", "{id}")
    placeholder = concat(lit("{name}"), regexp_extract(segment, _EXTENSION, 0))
    token = when(is_variable, placeholder).otherwise(segment).alias("token")
    tokens = array_sort(collect_list(struct("position", token)))["token"]
    return (
        Lookup(literal_names, [*position_keys, "segment"])
        .mark(segments, "is_literal")
        .groupBy("site", "uri", "num_requests")
        .agg(array_join(tokens, "/").alias("template"))
    )


def with_template(log: DataFrame, templates: DataFrame) -> DataFrame:
    """Add each request's ``template`` from ``path_templates``, falling back to the raw path."""
    template_lookup = Lookup(
        templates.select("site", "uri", "template"), ["site", "uri"]
    )
    return template_lookup.join(log, "left").withColumn(
        "template", coalesce("template", "uri")
    )


def learned_uri_templates(
    log: DataFrame, min_name_share: float = MIN_NAME_SHARE
) -> DataFrame:
    """Return the path count, request count and most requested path per site and template."""
    top_path = min_by("uri", struct(-col("num_requests"), "uri"))
    return (
        path_templates(log, min_name_share)
        .groupBy("site", "template")
        .agg(
            count("*").alias("num_paths"),
            total("num_requests"),
            top_path.alias("example_path"),
        )
    )


def _path_segments(log: DataFrame, min_section_share: float) -> DataFrame:
    """Explode each distinct path into one row per segment, with position, section and depth."""
    paths = checkpoint(
        log.filter(all_not_null("uri"))
        .groupBy("site", "uri")
        .agg(num_requests())
        .withColumn("segments", transform(split("uri", "/"), _mask_variable_segment))
        .withColumn("section", coalesce(get("segments", 1), lit("")))
    )
    section_requests = paths.groupBy("site", "section").agg(total("num_requests"))
    site_requests = paths.groupBy("site").agg(
        F.sum("num_requests").alias("site_requests")
    )
    common_sections = (
        Lookup(site_requests, ["site"])
        .join(section_requests)
        .filter(col("num_requests") >= min_section_share * col("site_requests"))
    )
    return (
        Lookup(common_sections, ["site", "section"])
        .mark(paths, "is_common")
        .withColumn(
            "section", when(col("is_common"), col("section")).otherwise("{name}")
        )
        .withColumn("depth", size("segments"))
        .select("*", posexplode("segments").alias("position", "segment"))
        .drop("segments")
    )


def _mask_variable_segment(segment: Column) -> Column:
    return (
        when(segment.rlike(_NUMBER), "{number}")
        .when(segment.rlike(_HEX_ID), "{id}")
        .otherwise(segment)
    )
