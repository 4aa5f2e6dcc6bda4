"""Dataset versions: parse tree model files, validate versions and resolve the latest one."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldstrata.operators.keyed import latest

VERSION_KEY = ("form_id", "version_name")
ROLES = ("single", "urban", "rural")
IS_USABLE_SQL = "layout IN ('single', 'stratified')"

MODEL_SCHEMA = """struct<
    ylevels: array<string>,
    xlevels: map<string, array<string>>,
    csplit: array<array<int>>,
    nodes: array<struct<id: bigint, var: string, ncat: int, index: double, counts: array<bigint>>>>"""

# A file's role is derived from its file name suffix.
_ROLE_SQL = """CASE
    WHEN endswith(file_name, 'cart_urban.json') THEN 'urban'
    WHEN endswith(file_name, 'cart_rural.json') THEN 'rural'
    WHEN endswith(file_name, 'cart.json') AND file_name NOT RLIKE 'urban|rural' THEN 'single'
END"""

# Spark's JSON reader stops after the first value. Wrapping the body in an array makes trailing text a parse error.
_JSON_OBJECTS_SQL = f"IF(tree IS NULL, NULL, from_json(concat('[', body, ', null]'), 'array<{MODEL_SCHEMA}>'))"

_SINGLE_MODEL_SQL = """IF(size(objects) = 2, get(filter(objects, model ->
    size(model.ylevels) > 0 AND model.xlevels IS NOT NULL AND model.csplit IS NOT NULL
    AND size(model.nodes) > 0
    AND forall(model.nodes, node -> node.id > 0 AND node.var IS NOT NULL AND size(node.counts) > 0)
), 0), NULL)"""


def parse_model_files(files: DataFrame) -> DataFrame:
    """Add each file's role as ``tree`` and its parsed content as ``model``, which is null if unreadable."""
    return (
        files.selectExpr("*", f"{_ROLE_SQL} AS tree")
        .selectExpr("* EXCEPT (body)", f"{_JSON_OBJECTS_SQL} AS objects")
        .selectExpr("* EXCEPT (objects)", f"{_SINGLE_MODEL_SQL} AS model")
    )


def get_readable_models(files: DataFrame) -> DataFrame:
    """Return every readable tree file, whether or not its version is usable."""
    return parse_model_files(files).filter("model IS NOT NULL")


def unreadable_files(files: DataFrame) -> DataFrame:
    """Return the files that are named like a tree file but do not contain a valid model."""
    unreadable = parse_model_files(files).filter("tree IS NOT NULL AND model IS NULL")
    return unreadable.select("file_id", *VERSION_KEY, "file_name")


def build_dataset_versions(files: DataFrame) -> DataFrame:
    """Return one row per version of each form's dataset.

    ``single``, ``urban`` and ``rural`` hold the latest file of each role. ``layout`` is ``unreadable``,
    ``single``, ``stratified`` or ``incomplete``. Versions are ordered by ``version_order``, the creation
    time and id of their latest file, and never by name.
    """
    latest_file_template = "max_by(struct(file_id, tree, model), file_id) FILTER (WHERE tree = '{0}') AS {0}"
    versions = (
        parse_model_files(files)
        .groupBy(*VERSION_KEY)
        .agg(
            F.expr("max(struct(created_at, file_id)) AS version_order"),
            F.expr("count(*) AS n_files"),
            F.expr("bool_or(endswith(file_name, '.parquet')) AS has_survey"),
            F.expr("""CASE
                WHEN bool_or(tree IS NOT NULL AND model IS NULL) THEN 'unreadable'
                WHEN bool_or(tree = 'single') THEN 'single'
                WHEN bool_or(tree = 'urban') AND bool_or(tree = 'rural') THEN 'stratified'
                ELSE 'incomplete'
            END AS layout"""),
            *(F.expr(latest_file_template.format(role)) for role in ROLES),
        )
    )
    max_version_order = F.max("version_order").over(Window.partitionBy("form_id"))
    return versions.withColumn("is_latest", F.col("version_order") == max_version_order)


def is_requested_version(version_name: str | None) -> Column:
    """Return a predicate that matches the named version, or the latest if no name is given."""
    return F.col("version_name") == version_name if version_name else F.col("is_latest")


def filter_requested_files(files: DataFrame, version_name: str | None) -> DataFrame:
    """Filter to the files of each form's named or latest version, without parsing them."""
    latest_version_name = F.expr(
        "max_by(version_name, struct(created_at, file_id)) OVER (PARTITION BY form_id)"
    )
    flagged_files = files.withColumn(
        "is_latest", F.col("version_name") == latest_version_name
    )
    return flagged_files.filter(is_requested_version(version_name)).drop("is_latest")


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest of the given versions for each form."""
    return latest(versions, ["form_id"], ["version_order"])


def get_usable_models(versions: DataFrame) -> DataFrame:
    """Return the tree files of the usable versions: the single tree if there is one, otherwise both strata."""
    return versions.filter(IS_USABLE_SQL).selectExpr(
        *VERSION_KEY,
        "version_order",
        "inline(IF(layout = 'single', array(single), array(rural, urban)))",
    )


def require_version(files: DataFrame, version_name: str | None) -> None:
    """Raise ``LookupError`` if a version name is given and no form has that version."""
    if version_name and files.filter(is_requested_version(version_name)).isEmpty():
        raise LookupError(f"the dataset has no version named {version_name!r}")


def require_trees(files: DataFrame) -> None:
    """Raise ``FileNotFoundError`` if there are no files, or ``ValueError`` if any form's latest trees are unusable."""
    if files.isEmpty():
        raise FileNotFoundError("there are no tree files")
    if failure := version_problems(build_dataset_versions(files)).first():
        raise ValueError(
            f"form {failure.form_id} has {failure.problem.replace('_', ' ')}"
        )


def version_problems(
    versions: DataFrame,
    version_name: str | None = None,
    *,
    trees: bool = True,
    survey: bool = False,
) -> DataFrame:
    """Return the forms whose requested version is unknown or lacks required trees or survey data, with the ``problem``."""
    requested_version = F.when(
        is_requested_version(version_name),
        F.struct("version_name", "layout", "has_survey"),
    )
    forms = (
        versions.groupBy("form_id")
        .agg(F.max(requested_version).alias("chosen"))
        .select("form_id", "chosen.*")
    )
    problem = F.when(F.col("version_name").isNull(), "unknown_version")
    if trees:
        problem = problem.when(
            ~F.expr(IS_USABLE_SQL), F.concat("layout", F.lit("_trees"))
        )
    if survey:
        problem = problem.when(~F.col("has_survey"), "no_survey_file")
    return forms.select(*VERSION_KEY, problem.alias("problem")).filter(
        "problem IS NOT NULL"
    )
