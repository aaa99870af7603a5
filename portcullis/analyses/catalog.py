"""Product catalogue scraping: coverage, rescrape intervals and id enumeration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lag, lead, when

from portcullis.analyses.enrichment import REQUEST_KEY
from portcullis.analyses.quality import deduplicate_requests
from portcullis.analyses.scrapers import product_fetches
from portcullis.functions.aggregates import total, sum_if
from portcullis.functions.conditions import (
    is_allowed,
    is_endpoint_request,
    all_not_null,
    has_session,
)
from portcullis.functions.http import search_term
from portcullis.functions.times import as_date, date_number
from portcullis.operators.lookups import Lookup
from portcullis.operators.sequences import SLICE, Sequences


def scraped_catalog_coverage(
    log: DataFrame, sessions: Lookup, articles: DataFrame
) -> DataFrame:
    """Return the count, share and value of articles in allowed scraper requests, per category."""
    hits = (
        product_fetches(log.filter(is_allowed()), sessions)
        .groupBy(col("product").alias("article_no"))
        .agg(count("*").alias("num_hits"))
    )
    is_scraped = col("num_hits").isNotNull()
    return (
        articles.join(hits, "article_no", "left")
        .groupBy("category")
        .agg(
            count("*").alias("articles"),
            count_if(is_scraped).alias("scraped_articles"),
            (count_if(is_scraped) / count("*")).alias("coverage"),
            sum_if(is_scraped, "num_hits").alias("num_hits"),
            sum_if(is_scraped, "price_cents").alias("scraped_value_cents"),
        )
    )


def product_rescrape_intervals(log: DataFrame, sessions: Lookup) -> DataFrame:
    """Summarize the UTC dates on which each product was scraped and the gaps between them."""
    scrape_dates = (
        product_fetches(log, sessions, date_number("unixtime").alias("date"))
        .filter(all_not_null("product", "date"))
        .select("product", "date")
        .distinct()
    )
    # Each window partition has one row per date, regardless of how often the product was fetched.
    previous_date = lag("date").over(Window.partitionBy("product").orderBy("date"))
    return (
        scrape_dates.withColumn("gap", col("date") - previous_date)
        .groupBy("product")
        .agg(
            count("*").alias("dates_scraped"),
            as_date(F.min("date")).alias("first_date"),
            as_date(F.max("date")).alias("last_date"),
            F.min("gap").alias("shortest_gap_days"),
            F.max("gap").alias("longest_gap_days"),
        )
    )


def catalog_walks(log: DataFrame, min_length: int = 10) -> DataFrame:
    """Find runs of at least ``min_length`` views whose article number changes by a constant step.

    Requests are deduplicated first. Requests for other pages do not break a run, and two adjacent
    runs may share the request at which the step changes.
    """
    views = Sequences(_article_views(log), ["c_session"], ["unixtime", "request_id"])
    slice_window = views.within_slice()
    partial_runs = (
        views.with_previous("article")
        .filter(col("previous").isNotNull())
        .withColumn("step", col("article") - col("previous.article"))
        .withColumn("turns", col("step") != lag("step").over(slice_window))
        .withColumn("ends_slice", lead("step").over(slice_window).isNull())
        .withColumn("stretch", count_if("turns").over(slice_window))
        .groupBy("c_session", SLICE, "stretch", "step")
        .agg(
            count("*").alias("steps"),
            F.min("previous").alias("first"),
            ((col("stretch") == 0) | bool_or("ends_slice")).alias("at_border"),
        )
        .filter(col("at_border") | (col("steps") + 1 >= min_length))
    )
    return (
        _merge_runs_across_slices(partial_runs)
        .filter((col("step") != 0) & (col("steps") + 1 >= min_length))
        .select(
            "c_session",
            col("first.request_id").alias("first_request_id"),
            "step",
            (col("steps") + 1).alias("num_requests"),
            col("first.article").alias("first_article"),
            (col("first.article") + col("step") * col("steps")).alias("last_article"),
        )
    )


def _article_views(log: DataFrame) -> DataFrame:
    """Return deduplicated product views that have a session and a numeric product id."""
    product = when(is_endpoint_request(), search_term(col("params"))).alias("product")
    session = when(is_endpoint_request(), col("c_session")).alias("c_session")
    article = col("product").cast("long").alias("article")
    return (
        deduplicate_requests(
            log.select(*REQUEST_KEY, "day", "unixtime", session, product)
        )
        .filter(
            has_session()
            & all_not_null("unixtime")
            & col("product").rlike(r"\A[0-9]{1,18}\z")
        )
        .select("c_session", "unixtime", "request_id", article)
    )


def _merge_runs_across_slices(partial_runs: DataFrame) -> DataFrame:
    """Merge runs that were split at slice boundaries. Interior runs stay partitioned by slice."""
    run_window = Window.partitionBy("c_session", "inside").orderBy(SLICE, "stretch")
    extends_run = (col("stretch") == 0) & col("step").eqNullSafe(
        lag("step").over(run_window)
    )
    return (
        partial_runs.withColumn("inside", when(~col("at_border"), col(SLICE)))
        .withColumn("opens", ~extends_run)
        .withColumn("walk", count_if("opens").over(run_window))
        .groupBy("c_session", "inside", "walk", "step")
        .agg(total("steps"), F.min("first").alias("first"))
    )
