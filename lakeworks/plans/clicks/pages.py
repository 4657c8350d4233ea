"""Page navigation metrics. ``actions`` is the output of ``messages.clicks_to_actions``."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if

from lakeworks.functions.times import whole_seconds_between
from lakeworks.operators.pagerank import pagerank
from lakeworks.operators.quantiles import frequency_distribution, median
from lakeworks.operators.timelines import as_of_join, with_next_value
from lakeworks.plans.clicks.messages import (
    filter_attributable,
    click_time,
    flatten,
    is_yes,
)
from lakeworks.workspace import materialize

# Inactivity timeout: a longer gap between two actions ends the session.
SESSION_GAP = timedelta(minutes=30)


def page_views(actions: DataFrame) -> DataFrame:
    """Return ``customer_id``, ``time`` and ``page_id`` for views where all three are non-null."""
    views = filter_attributable(actions).filter("is_view AND page_id IS NOT NULL")
    return views.select("customer_id", "time", "page_id")


def _count_transitions(actions: DataFrame, gap: timedelta) -> DataFrame:
    views = with_next_value(
        page_views(actions).distinct(), ["customer_id"], "time", "page_id", gap
    )
    grouped = views.groupBy(
        col("page_id").alias("from_page"), col("successor").alias("to_page")
    )
    return materialize(grouped.agg(count("*").alias("transitions")))


def _views_per_page(transition_counts: DataFrame) -> DataFrame:
    return transition_counts.groupBy("from_page").agg(
        F.sum("transitions").alias("views")
    )


def transitions(actions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Count page-to-page transitions, with their ``share`` of the source page's views.

    A view with no subsequent view within ``gap`` is an exit and has a null ``to_page``.
    """
    transition_counts = _count_transitions(actions, gap)
    with_totals = transition_counts.join(
        _views_per_page(transition_counts), "from_page"
    )
    return with_totals.withColumn("share", col("transitions") / col("views")).drop(
        "views"
    )


def importance(actions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return each page's view count and its PageRank in the page transition graph."""
    transition_counts = _count_transitions(actions, gap)
    ranks = pagerank(transition_counts.toDF("source", "target", "weight")).toDF(
        "page_id", "importance"
    )
    return (
        _views_per_page(transition_counts)
        .withColumnRenamed("from_page", "page_id")
        .join(ranks, "page_id")
    )


def engagement(messages: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Compute views, distinct viewers, scrolled views and median dwell time per page.

    A view ends at the customer's next view. If there is none within ``gap``, it times out with a
    null dwell time. It counts as scrolled if the customer scrolls down that page before it ends.
    """
    view_key = ["customer_id", "page_id", "time"]
    fields = ["customer_id", "page_id", "timestamp", "is_page_view", "is_scroll_down"]
    flags = [
        is_yes("is_page_view").alias("is_view"),
        is_yes("is_scroll_down").alias("scrolls"),
    ]
    clicks = (
        flatten(messages, fields)
        .withColumn("time", click_time())
        .select(*view_key, *flags)
    )
    clicks = materialize(clicks.dropna().filter("is_view OR scrolls"))

    # The as-of join deduplicates views and adds each view's first scroll as ``event_time``.
    views = as_of_join(
        clicks.filter("is_view"), clicks.filter("scrolls"), view_key[:2], "time", gap
    )
    views = with_next_value(
        views, ["customer_id"], "time", "time", gap, tie_break="page_id"
    )
    view_end = coalesce("successor", col("time") + gap)
    views = views.select(
        *view_key,
        (col("event_time") < view_end).alias("is_scrolled"),
        whole_seconds_between("time", "successor").alias("dwell"),
    )
    views = materialize(views)
    dwell_distribution = frequency_distribution(views, ["page_id"], "dwell").groupBy(
        "page_id"
    )
    counts = views.groupBy("page_id").agg(
        count("*").alias("views"),
        count_distinct("customer_id").alias("viewers"),
        count_if("is_scrolled").alias("scrolled_views"),
    )
    return counts.join(
        dwell_distribution.agg(median().alias("median_dwell_seconds")), "page_id"
    )
