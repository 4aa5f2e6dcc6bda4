"""Survey storage partitioned by form and dataset version, so that reads scan only the requested version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstrata.operators.versions import is_requested_version
from fieldstrata.sources.runs import version_folder
from fieldstrata.sources.store import TableStore

PARTITION_COLUMNS = ("form_id", "version")


def store_surveys(respondents_df: DataFrame, root: str) -> None:
    """Publish the surveys under ``root``. Rebalancing avoids small files while still splitting large versions."""
    store = TableStore(respondents_df.sparkSession, root)
    rebalanced_df = respondents_df.select("*", version_folder()).hint(
        "rebalance", *PARTITION_COLUMNS
    )
    store.replace("respondents", rebalanced_df, partition_by=PARTITION_COLUMNS)
    store.publish()


def read_survey_version(
    spark: SparkSession, root: str, versions: DataFrame, version_name: str | None = None
) -> DataFrame:
    """Read each form's respondents for ``version_name``, or for its latest version by default.

    A form whose version is unknown or has no survey file returns no rows. The selected versions are applied
    as a partition filter, so all other files are pruned.
    """
    respondents_df = TableStore(spark, root).read("respondents")
    selected_versions_df = versions.filter(
        is_requested_version(version_name) & F.col("has_survey")
    )
    partition_keys = [
        f"{form_id}/{folder}"
        for form_id, folder in selected_versions_df.select(
            "form_id", version_folder()
        ).collect()
    ]
    return respondents_df.filter(
        F.concat_ws("/", *PARTITION_COLUMNS).isin(partition_keys)
    ).drop("version")
