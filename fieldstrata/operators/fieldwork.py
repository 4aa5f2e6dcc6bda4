"""Fieldwork monitoring: enumerator scorecards, geographic distribution, drift and re-interview sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldstrata.operators import cleaning
from fieldstrata.operators.changes import states
from fieldstrata.operators.forest import TREE_KEY, Forest
from fieldstrata.operators.routing import is_low_confidence, route_respondents
from fieldstrata.operators.segments import is_max_within_group, share_within_group
from fieldstrata.variables import LOCATION

ENUMERATOR_KEY = ("form_id", "created_by")

# Sampling splits each group into 2^12 hash buckets, so no task sorts more than a small part of it.
SLICE_BITS = 12

# A corrected share below this threshold is treated as converging to zero and reported as zero.
SHARE_EPSILON = 1e-9


def build_enumerator_scorecard(
    change_log: DataFrame, forest: Forest, threshold: float
) -> DataFrame:
    """Count live and deleted submissions per form and enumerator, and data quality issues in the live ones."""

    def count_live(condition: Column, name: str) -> Column:
        return F.count_if(~F.col("is_deleted") & condition).alias(name)

    current_states = states(
        cleaning.accepted(
            change_log.withColumn(
                "contradicts", cleaning.has_conflicting_copies(change_log)
            )
        )
    )
    return (
        route_respondents(current_states, forest, LOCATION)
        .groupBy(*ENUMERATOR_KEY)
        .agg(
            count_live(F.lit(True), "n_live"),
            F.count_if("is_deleted").alias("n_deleted"),
            count_live(F.col("status") == "dead_end", "n_dead_end"),
            count_live(F.col("status") == "missing_answer", "n_missing_answer"),
            count_live(is_low_confidence(threshold), "n_low_confidence"),
            count_live(F.col("contradicts"), "n_contradicting"),
            count_live(F.expr("latitude IS NULL OR longitude IS NULL"), "n_no_gps"),
            F.expr("count(DISTINCT IF(is_deleted, NULL, date(created_at))) AS n_days"),
        )
    )


def count_segments_by_grid_cell(routed: DataFrame, cells_per_degree: int) -> DataFrame:
    """Count rows per grid cell and segment, excluding (0, 0), the sentinel for no GPS fix."""
    cell_key = ("form_id", "cell_y", "cell_x")
    geolocated = routed.filter(
        "abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude != 0 OR longitude != 0)"
    )
    return (
        geolocated.filter("segment IS NOT NULL")
        .withColumn("cell_y", F.floor(F.col("latitude") * cells_per_degree).cast("int"))
        .withColumn(
            "cell_x", F.floor(F.col("longitude") * cells_per_degree).cast("int")
        )
        .groupBy(*cell_key, "segment")
        .agg(F.count("*").alias("n"))
        .withColumns(
            {
                "share": share_within_group(*cell_key),
                "is_largest": is_max_within_group(*cell_key, ties="segment"),
            }
        )
    )


def compute_monthly_drift(submissions: DataFrame, survey: DataFrame) -> DataFrame:
    """Compare the monthly segment distribution of routed submissions with that of routed survey respondents."""

    def count_segments(routed: DataFrame, keys: list[str], name: str) -> DataFrame:
        counts = (
            routed.dropna(subset=[*keys, "segment"]).groupBy(*keys, "segment").count()
        )
        by_segment = F.map_from_entries(F.collect_list(F.struct("segment", "count")))
        return counts.groupBy(*keys).agg(
            by_segment.alias(name), F.sum("count").alias(f"{name}_total")
        )

    monthly_counts = count_segments(
        submissions.withColumn("month", F.trunc("created_at", "month")),
        ["form_id", "month"],
        "field",
    )
    return (
        monthly_counts.join(
            count_segments(survey, ["form_id"], "survey"), "form_id", "left"
        )
        .withColumn(
            "segment",
            F.expr(
                "explode(array_union(map_keys(field), nvl(map_keys(survey), array())))"
            ),
        )
        .selectExpr(
            "*",
            "coalesce(field[segment], 0) AS n_field",
            "coalesce(survey[segment], 0) AS n_survey",
        )
        .selectExpr(
            "form_id",
            "month",
            "segment",
            "n_field",
            "n_survey",
            "n_field / field_total AS field_share",
            "n_survey / survey_total AS survey_share",
        )
        .withColumn("ratio", F.try_divide("field_share", "survey_share"))
    )


def estimate_corrected_prevalence(
    submissions: DataFrame, survey: DataFrame, iterations: int = 100
) -> DataFrame:
    """Estimate each true segment's share of routed submissions, correcting for short-form misclassification.

    The labelled survey provides the confusion matrix. Expectation maximisation then finds the distribution of true
    segments that best explains the field predictions. Submissions in a segment never predicted in the survey are
    uninformative and counted as ``n_unmatched``. Both inputs are aggregated once; the iterations run on one row per tree.
    """
    confusion = (
        survey.dropna(subset=["segment", "known_segment"])
        .groupBy(*TREE_KEY, "known_segment", "segment")
        .count()
    )
    confusion_rates = (
        confusion.repartition(*TREE_KEY)
        .withColumn(
            "share", share_within_group(*TREE_KEY, "known_segment", count="count")
        )
        .groupBy(*TREE_KEY, "known_segment")
        .agg(
            F.expr("map_from_entries(collect_list(struct(segment, share))) AS typed_as")
        )
        .groupBy(*TREE_KEY)
        .agg(F.expr("collect_list(struct(known_segment, typed_as)) AS truths"))
    )
    counts = submissions.dropna(subset="segment").groupBy(*TREE_KEY, "segment").count()
    observed = counts.groupBy(*TREE_KEY).agg(
        F.expr("map_from_entries(collect_list(struct(segment, count))) AS seen")
    )

    def array_sum_sql(array_sql: str) -> str:
        return f"aggregate({array_sql}, 0L, (sum, n) -> sum + n)"

    # Allocate each observed segment's submissions to the true segments by posterior probability.
    joint_sql = "zip_with(shares, truths, (share, truth) -> share * nvl(truth.typed_as[found.key], 0))"
    allocation_sql = f"""aggregate({joint_sql}, 0D, (sum, part) -> sum + part,
        sum -> zip_with(next, {joint_sql}, (so_far, part) -> so_far + found.value / n_field * part / sum))"""
    corrected_sql = f"""aggregate(array_repeat(0, {iterations}), transform(truths, truth -> 1 / size(truths)),
        (shares, step) -> aggregate(map_entries(matched), transform(truths, t -> 0D), (next, found) -> {allocation_sql}))"""
    matched_sql = "map_filter(seen, (name, n) -> exists(truths, truth -> map_contains_key(truth.typed_as, name)))"
    return (
        confusion_rates.join(observed, list(TREE_KEY))
        .withColumn("matched", F.expr(matched_sql))
        .withColumn("n_field", F.expr(array_sum_sql("map_values(matched)")))
        .filter("n_field > 0")
        .select("*", F.posexplode(F.expr(corrected_sql)).alias("place", "estimate"))
        .withColumn("segment", F.expr("truths[place].known_segment"))
        .selectExpr(
            *(*TREE_KEY, "segment", "n_field"),
            f"{array_sum_sql('map_values(seen)')} - n_field AS n_unmatched",
            "nvl(matched[segment], 0) / n_field AS raw_share",
            f"IF(estimate < {SHARE_EPSILON}, 0D, estimate) AS corrected_share",
        )
    )


def draw_stratified_sample(
    df: DataFrame,
    interval: int,
    group_by: Sequence[str],
    key: Sequence[str],
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ``ceil(n / interval)`` of each group's n rows, adding ``n_group`` and a ``weight``.

    The rows with the lowest hash of ``key`` and ``seed`` are selected, so the sample is deterministic. The
    hash's leading bits split each group into buckets. Cumulative counts identify the buckets that contribute
    to the sample, and only those are sorted, each independently.
    """
    hashed = df.withColumn("ticket", F.xxhash64(F.lit(seed), *key)).withColumns(
        {"group": F.struct(*group_by), "slice": F.shiftright("ticket", 64 - SLICE_BITS)}
    )
    group_window = Window.partitionBy("group")
    sampled_buckets = (
        hashed.groupBy("group", "slice")
        .count()
        .withColumn("n_group", F.sum("count").over(group_window))
        .withColumn(
            "n_before",
            F.sum("count").over(group_window.orderBy("slice")) - F.col("count"),
        )
        .withColumn("n_drawn", F.expr(f"(n_group + {interval - 1}) div {interval}"))
        .filter("n_before < n_drawn")
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("group", "slice").orderBy("ticket", *key)
    )
    return (
        hashed.join(sampled_buckets, ["group", "slice"])
        .withColumn("place", rank_in_bucket)
        .filter("n_before + place <= n_drawn")
        .selectExpr(*df.columns, "n_group", "n_group / n_drawn AS weight")
    )
