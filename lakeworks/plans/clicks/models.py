"""Customer engagement models. ``actions`` is the output of ``messages.clicks_to_actions``."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    datediff,
    exp,
    explode,
    expr,
    lit,
    log,
    log1p,
    max_by,
    sequence,
    struct,
    when,
)

from lakeworks.operators.joins import LookupTable
from lakeworks.operators.learning import fit_logistic_regression
from lakeworks.operators.numbering import add_row_number
from lakeworks.operators.ranking import top_n_per_group
from lakeworks.operators.sequences import KeyedSequences
from lakeworks.plans.clicks.messages import filter_attributable
from lakeworks.plans.clicks.pages import page_views
from lakeworks.workspace import materialize

# Feature name -> (SQL expression for the daily count, exponential decay half-life in days).
_BEHAVIOUR_FEATURES = {
    "active_days": ("sign(clicks)", 28),
    "press_days": ("sign(presses)", 28),
    "recent_clicks": ("clicks", 14),
    "past_rides": ("rides", 180),
}
# Smoothing prior: pad each segment with this many average customers, so that small segments
# fall back to global popularity.
_AVERAGE_SEGMENT_SIZE = 50


def predict_booking_intent(
    actions: DataFrame, bookings: DataFrame, first_date: date, days: int = 7
) -> DataFrame:
    """Predict each known customer's ``intent`` to press Book Now within ``days`` of ``first_date``.

    The model is trained on the preceding period, with features computed up to its start and its
    presses as labels. The returned ``pressed`` is the actual outcome and is not a model input.
    """
    click_events = filter_attributable(actions).selectExpr(
        "customer_id",
        "to_date(time) AS date",
        "1 AS clicks",
        "int(is_press) AS presses",
    )
    ride_events = bookings.filter("customer_id IS NOT NULL").selectExpr(
        "customer_id", "to_date(pickup_timestamp) AS date", "1 AS rides"
    )
    daily_activity = materialize(
        click_events.unionByName(ride_events, allowMissingColumns=True)
        .groupBy("customer_id", "date")
        .agg(*(F.sum(name).alias(name) for name in ("clicks", "presses", "rides")))
        .fillna(0)
    )
    training_df = _build_features_and_label(
        daily_activity, first_date - timedelta(days=days), days
    )
    intent = fit_logistic_regression(
        training_df, list(_BEHAVIOUR_FEATURES), "pressed"
    ).alias("intent")
    return _build_features_and_label(daily_activity, first_date, days).select(
        "customer_id", "pressed", intent
    )


def _build_features_and_label(
    daily_activity: DataFrame, first_date: date, days: int
) -> DataFrame:
    age_days = datediff(lit(first_date), "date")
    features = [
        log1p(
            F.sum(
                when(age_days > 0, expr(count_expr) * F.pow(0.5, age_days / half_life))
            )
        ).alias(name)
        for name, (count_expr, half_life) in _BEHAVIOUR_FEATURES.items()
    ]
    is_known = count_if((age_days > 0) & (col("clicks") > 0)) > 0
    label = count_if(age_days.between(1 - days, 0) & (col("presses") > 0)) > 0
    return (
        daily_activity.groupBy("customer_id")
        .agg(*features, is_known.alias("is_known"), label.alias("pressed"))
        .filter("is_known")
    )


def recommend_pages(actions: DataFrame, before: date, count: int = 5) -> DataFrame:
    """Recommend to each customer ``count`` pages that they did not view ``before`` a date.

    Customers are segmented (``circle``) by their page with the highest TF-IDF score. Each segment
    ranks pages by how many of its members viewed them. For a customer who has viewed n pages, the
    best unseen ones are within the segment's top n + ``count``, so only those are candidates.
    """
    past_views = page_views(actions).filter(col("time") < before)
    views = materialize(
        past_views.groupBy("customer_id", "page_id").agg(F.count("*").alias("views"))
    )
    num_customers = views.select("customer_id").distinct().count()
    pages = views.groupBy("page_id").agg(
        (-log(F.count("*") / num_customers)).alias("rarity")
    )
    pages = add_row_number(pages, ["rarity", "page_id"], "place")
    views = LookupTable(pages.drop("place"), ["page_id"]).join(views)

    tfidf_sort_key = struct(log1p("views") * col("rarity"), "page_id")
    segments = materialize(
        views.groupBy("customer_id").agg(
            max_by("page_id", tfidf_sort_key).alias("circle"),
            (F.count("*") + count).alias("depth"),
        )
    )
    rankings = _rank_pages_by_segment(
        LookupTable(segments, ["customer_id"]).join(views), segments, pages
    )
    candidate_ranks = segments.select("customer_id", "circle", _explode_ranks("depth"))
    unseen_pages = (
        LookupTable(rankings, ["circle", "place"])
        .join(candidate_ranks, "inner")
        .join(views, ["customer_id", "page_id"], "anti")
    )
    recommendations = top_n_per_group(
        unseen_pages, ["customer_id"], [asc("place")], count
    )
    return recommendations.select("customer_id", "position", "page_id")


def _explode_ranks(max_rank_col: str) -> Column:
    return explode(sequence(lit(1), max_rank_col)).alias("place")


def _rank_pages_by_segment(
    views: DataFrame, segments: DataFrame, pages: DataFrame
) -> DataFrame:
    """Rank each segment's pages (``place``), covering the largest ``depth`` among its members."""
    max_depths = segments.groupBy("circle").agg(F.max("depth").alias("depth"))
    ranks = max_depths.select("circle", _explode_ranks("depth"))
    popular_pages = LookupTable(pages, ["place"]).join(ranks, "inner")
    score = F.count("customer_id") + _AVERAGE_SEGMENT_SIZE * exp(-col("rarity"))
    scored = (
        views.unionByName(popular_pages, allowMissingColumns=True)
        .groupBy("circle", "page_id", "rarity")
        .agg(struct(-score, "page_id").alias("standing"))
    )
    sequences = KeyedSequences(["circle"], "standing")
    ranked = sequences.running_sum(sequences.split(scored), "place", lit(1))
    return materialize(ranked.select("circle", "place", "page_id"))
