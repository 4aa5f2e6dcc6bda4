"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from fieldstrata.functions.names import quoted
from fieldstrata.variables import SAMPLING_FRAME_COLUMNS

# Slugified names of the columns that the collection server includes in every export.
STANDARD_COLUMNS = (
    "id_du_formulaire",
    "version_du_formulaire",
    "date_de_creation",
    "date_de_modification",
    "cree_par",
    "latitude",
    "longitude",
    "altitude",
    "precision",
)

_SHEET_ROW_DDL = "row_id bigint, form_id bigint"
_LABELS_DDL = "label_en string, label_fr string"

SCHEMAS = {
    "submissions": "seq bigint, form_id bigint, received_at timestamp_ntz, is_deleted boolean, "
    + ", ".join(f"{name} string" for name in STANDARD_COLUMNS),
    "export_files": """
        file_id bigint, form_id bigint, fetched_at timestamp_ntz, is_deleted boolean, body string""",
    "respondents": """
        respondent_id bigint, form_id bigint, version_name string, strata string, district string,
        cluster_id bigint, weight double, age bigint, hh_size bigint, children bigint, spend double,
        savings double, clinic_km double, livelihood string, education string, water_source string,
        has_phone boolean, assets string, occupation string, known_segment string""",
    "screenings": """
        screening_id bigint, respondent_id bigint, screened_at timestamp_ntz, age bigint, area string,
        residence string, consent string""",
    "node_answers": """
        answer_id bigint, respondent_id bigint, form_id bigint, tree string, node_no bigint,
        variable string, answer string, answered_at timestamp_ntz""",
    "dataset_files": """
        file_id bigint, form_id bigint, version_name string, created_at timestamp_ntz, file_name string,
        body string""",
    "form_fields": f"{_SHEET_ROW_DDL}, form_version string, field_type string, field_name string",
    "config_questions": f"{_SHEET_ROW_DDL}, sheet string, variable string, question_type string, {_LABELS_DDL}",
    "config_choices": f"{_SHEET_ROW_DDL}, sheet string, variable string, choice string, {_LABELS_DDL}",
    "config_segments": f"{_SHEET_ROW_DDL}, segment string, {_LABELS_DDL}",
    "config_options": f"""
        {_SHEET_ROW_DDL}, option_kind string,
        config struct<src_question: string, constant: string, formula: string,
                      recodes: array<struct<old_code: string, new_code: string>>>""",
    "config_settings": f"{_SHEET_ROW_DDL}, setting string, setting_value string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder of files, with its declared schema.

    Declared columns missing from the files are read as null. For submissions, see :func:`read_submissions`.
    """
    path = f"{data_dir}/{name}.parquet"
    return (
        read_submissions(spark, path)
        if name == "submissions"
        else spark.read.schema(SCHEMAS[name]).parquet(path)
    )


def read_submissions(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the declared columns, followed by all form-specific columns as strings, in file schema order.

    Column order determines precedence among duplicate columns for a question. The standard columns are required.
    """
    declared_schema = StructType.fromDDL(SCHEMAS["submissions"])
    file_schema = spark.read.parquet(*paths, mergeSchema=True).schema
    if missing_columns := [
        name for name in STANDARD_COLUMNS if name not in file_schema.names
    ]:
        raise ValueError(f"{paths[0]} lacks the columns {missing_columns}")
    answer_fields = [
        field for field in file_schema if field.name not in declared_schema.names
    ]
    non_string_columns = [
        field.name
        for field in answer_fields
        if not isinstance(field.dataType, StringType)
    ]
    df = spark.read.schema(StructType([*declared_schema, *answer_fields])).parquet(
        *paths
    )
    return df.withColumns(
        {name: F.col(quoted(name)).cast("string") for name in non_string_columns}
    )


def read_survey(spark: SparkSession, path: str) -> DataFrame:
    """Read any survey, using the declared schema for the sampling frame and the file schema for the variables."""
    sampling_frame_fields = [
        field
        for field in StructType.fromDDL(SCHEMAS["respondents"])
        if field.name in SAMPLING_FRAME_COLUMNS
    ]
    variable_fields = [
        field
        for field in spark.read.parquet(path, mergeSchema=True).schema
        if field.name not in SAMPLING_FRAME_COLUMNS
    ]
    return spark.read.schema(
        StructType(sampling_frame_fields + variable_fields)
    ).parquet(path)
