"""Assign survey respondents and field submissions to segments, and publish the results."""

from dataclasses import asdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldstrata.operators import changes, cleaning, options, screening, versions
from fieldstrata.operators.configuration import Configuration, label_segments
from fieldstrata.operators.forest import Forest
from fieldstrata.operators.questionnaire import FormSettings
from fieldstrata.operators.routing import is_low_confidence, route_respondents
from fieldstrata.operators.versions import VERSION_KEY
from fieldstrata.sources.runs import RunArchive, new_run_stamp, version_folder
from fieldstrata.sources.store import OutputSpec, TableStore
from fieldstrata.variables import LOCATION, Variables

RESULT_COLUMNS = (
    "tree",
    "node_id",
    "status",
    "segment",
    "confidence",
    "low_confidence",
)

# Archive key for runs that score each respondent with the trees of their own dataset version.
OWN_VERSIONS = "own_versions"


def apply_questionnaire(
    respondents: DataFrame,
    forest: Forest,
    config: Configuration,
    settings: FormSettings = FormSettings(),
    screenings: DataFrame | None = None,
) -> DataFrame:
    """Compute the result that the questionnaire would produce for each respondent.

    Steps, in order: apply screening and resolve the stratum, if enabled; calculate and recode answers; fill in
    constants for hidden questions; route through the trees; flag low confidence; add the segment label. Ineligible
    respondents get the status ``screened_out`` and no other results.
    """
    if not settings.screening:
        prepared = respondents.selectExpr(
            "*", "true AS eligible", "strata AS strata_used"
        )
    elif screenings is None:
        raise ValueError("screening is enabled, but no screenings were given")
    else:
        prepared = screening.with_latest_screening(respondents, screenings)
        prepared = screening.resolve_stratum(
            screening.evaluate_eligibility(prepared, config), config
        )

    variables = Variables.of(respondents)
    prepared = options.hide(
        options.apply_form_options(prepared, config.config_options, variables),
        config.config_options,
        variables,
    )
    routed = route_respondents(
        prepared, forest, "strata_used", settle_dead_ends=settings.settle_dead_ends
    )
    cols_to_mask = ("strata_used", "tree", "node_id", "segment", "confidence")
    masked = routed.withColumns(
        {name: F.expr(f"IF(eligible, {name}, NULL)") for name in cols_to_mask}
        | {"status": F.expr("IF(eligible, status, 'screened_out')")}
    )
    flagged = masked.withColumn(
        "low_confidence", is_low_confidence(settings.low_confidence_threshold)
    )
    return label_segments(flagged, config).select(
        "respondent_id", "form_id", "strata_used", *RESULT_COLUMNS, "segment_label"
    )


def write_scored_respondents(
    respondents: DataFrame,
    files: DataFrame,
    config: Configuration,
    output_dir: str,
    tool_version: str,
    version_name: str | None = None,
    settings: FormSettings = FormSettings(),
    screenings: DataFrame | None = None,
    run_stamp: str | None = None,
) -> TableStore:
    """Publish :func:`apply_questionnaire` output as ``results``, with the config, skipped forms and unusable options."""
    versions.require_version(files, version_name)
    forest = Forest.of_dataset(files, version_name)
    outputs = {
        "results": apply_questionnaire(
            respondents, forest, config, settings, screenings
        ),
        "skipped_forms": versions.version_problems(
            versions.build_dataset_versions(files), version_name
        ),
        "void_options": options.void_options(
            config.config_options, Variables.of(respondents)
        ),
        **config.sheets(),
    }
    parameters = {"version_name": version_name, **asdict(settings)}
    return RunArchive(files.sparkSession, output_dir).publish(
        tool_version, run_stamp, outputs, parameters
    )


def write_scored_submissions(
    log: DataFrame, forest: Forest, store: TableStore, threshold: float = 0
) -> None:
    """Publish each non-deleted submission's segment as ``typed``, partitioned by form, and quarantine invalid rows."""
    routed = route_respondents(changes.get_live_states(log), forest, LOCATION)
    scored = routed.withColumn("low_confidence", is_low_confidence(threshold))
    scored = scored.select(
        *changes.SUBMISSION_KEY, "updated_at", "form_version", *RESULT_COLUMNS
    ).hint("rebalance", "form_id")
    store.replace_all(
        {
            "typed": OutputSpec(scored, partition_by=["form_id"]),
            "rejected": cleaning.rejected(log),
        }
    )
    store.publish(threshold=threshold)


def write_versioned_scores(
    respondents: DataFrame,
    versioned_forest: Forest,
    archive: RunArchive,
    threshold: float = 0,
    run_stamp: str | None = None,
) -> TableStore:
    """Publish a run that scores each respondent with the trees of their own dataset version.

    The run's ``versions`` table lists the dataset versions it covers, with their row counts.
    """
    run_stamp, routed = run_stamp or new_run_stamp(), route_respondents(
        respondents, versioned_forest, match=VERSION_KEY
    )
    scores = routed.withColumn("low_confidence", is_low_confidence(threshold))
    scores = scores.select(
        "respondent_id", *VERSION_KEY, *RESULT_COLUMNS, version_folder()
    ).hint("rebalance", "version")

    def summarize_versions(run: TableStore) -> dict[str, DataFrame]:
        by_version = run.read("scores").groupBy(
            *VERSION_KEY, F.lit(run_stamp).alias("run_stamp")
        )
        count_exprs = (
            "count(*) AS n_rows",
            "count(segment) AS n_typed",
            "count_if(low_confidence) AS n_low_confidence",
        )
        return {"versions": by_version.agg(*map(F.expr, count_exprs))}

    outputs = {"scores": OutputSpec(scores, partition_by=["version"])}
    return archive.publish(
        OWN_VERSIONS, run_stamp, outputs, {"threshold": threshold}, summarize_versions
    )


def versioned_score_counts(archive: RunArchive) -> DataFrame:
    """Return counts per dataset version and completed scoring run, flagging the latest run of each version."""
    latest_run_stamp = F.max("run_stamp").over(Window.partitionBy(*VERSION_KEY))
    return archive.read_all(OWN_VERSIONS, "versions").withColumn(
        "is_current", F.col("run_stamp") == latest_run_stamp
    )
