"""Queries that read versions of the full surveys and profile their answers."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from fieldstrata.operators.sizing import materialize_if_small
from fieldstrata.operators.versions import (
    ROLES,
    VERSION_KEY,
    build_dataset_versions,
    version_problems,
)
from fieldstrata.sources.files import work_folder
from fieldstrata.sources.store import report
from fieldstrata.sources.survey_store import read_survey_version, store_surveys
from fieldstrata.sources.tables import read_table
from fieldstrata.variables import SURVEY_VARIABLES

VERSION_REQUESTS = {"latest": None, "named": "v9"}


def _union_version_requests(query_fn: Callable[[str | None], DataFrame]) -> DataFrame:
    dfs = (
        query_fn(version_name).withColumn("request", F.lit(name))
        for name, version_name in VERSION_REQUESTS.items()
    )
    return reduce(DataFrame.unionByName, dfs)


def scan_survey_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each form's latest survey version and version ``v9``, and report forms missing either."""
    root = work_folder(spark, "surveys")
    store_surveys(read_table(spark, data_dir, "respondents"), root)
    versions_df = materialize_if_small(
        build_dataset_versions(read_table(spark, data_dir, "dataset_files")).drop(
            *ROLES
        )
    )
    find_problems = partial(version_problems, versions_df, trees=False, survey=True)
    report("forms_without_survey", _union_version_requests(find_problems))
    return _union_version_requests(
        partial(read_survey_version, spark, root, versions_df)
    ).select(
        "request",
        "respondent_id",
        *VERSION_KEY,
        "strata",
        "age",
        "hh_size",
        "livelihood",
        "has_phone"
    )
