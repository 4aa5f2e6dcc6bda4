"""The command line: one command per job, and ``query`` for any ready-made query."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fieldstrata.jobs import (
    authoring,
    modelling,
    onboarding,
    remote_sync,
    scoring,
    sync,
)
from fieldstrata.operators.changes import SUBMISSION_KEY
from fieldstrata.operators.cleaning import get_variables_to_merge
from fieldstrata.operators.configuration import Configuration
from fieldstrata.operators.questionnaire import FormSettings
from fieldstrata.operators.versions import require_trees
from fieldstrata.plans.catalog import all_queries
from fieldstrata.plans.inputs import load_current_forest
from fieldstrata.session import start_session
from fieldstrata.sources.database import URL_SETTING, DatabaseTable
from fieldstrata.sources.files import exists
from fieldstrata.sources.model_files import LOOSE_VERSION, read_tree_files
from fieldstrata.sources.store import TableStore
from fieldstrata.sources.synced_table import DEFAULT_TABLE, SyncedTable
from fieldstrata.sources.tables import read_survey, read_table
from fieldstrata.streaming import exports, interviews, submissions
from fieldstrata.streaming.batches import read_inbox
from fieldstrata.variables import STRATA, Variables

Arguments = argparse.Namespace

TOKEN_CONFIG_KEY = "spark.fieldstrata.serverToken"

# The streaming jobs, and the input table whose rows arrive in each one's inbox.
STREAM_INPUTS = {
    "sync": "submissions",
    "segment-counts": "submissions",
    "field-activity": "submissions",
    "exports": "export_files",
    "interviews": "node_answers",
}


def _read(spark: SparkSession, given: Arguments, *tables: str) -> list[DataFrame]:
    return [read_table(spark, given.data, name) for name in tables]


def _get_survey_path(given: Arguments) -> str:
    return given.survey or f"{given.data}/respondents.parquet"


def _load_survey(spark: SparkSession, given: Arguments) -> DataFrame:
    return read_survey(spark, _get_survey_path(given))


def _load_tree_files(spark: SparkSession, given: Arguments) -> DataFrame:
    if not (given.urban and given.rural):
        raise SystemExit("give both --urban and --rural")
    return read_tree_files(
        spark, {stratum: getattr(given, stratum) for stratum in STRATA}, given.form
    )


def _build_form_settings(given: Arguments) -> FormSettings:
    return FormSettings(
        **{
            setting.name: getattr(given, setting.name)
            for setting in fields(FormSettings)
        }
    )


def _sync(spark: SparkSession, given: Arguments) -> object:
    """Bring the stored table of submissions up to date, and export it as CSV."""
    if given.database:
        target = DatabaseTable(
            spark, spark.conf.get(URL_SETTING, None), given.table, SUBMISSION_KEY
        )
        synced = (
            target.greatest("updated_at", per="form_id") if target.exists() else None
        )
        run = partial(remote_sync.sync_database, target=target)
    else:
        target = SyncedTable(spark, given.output, given.table)
        synced = target.marks() if target.edition else None
        run = partial(sync.sync_submissions, warehouse=given.output, table=given.table)

    form_fields = read_table(spark, given.data, "form_fields")
    if not given.server:
        log = read_table(spark, given.data, "submissions")
        variables = get_variables_to_merge(log, form_fields)
    elif given.forms:
        access = {"transport": "url", "token": spark.conf.get(TOKEN_CONFIG_KEY, None)}
        known = None if given.force else synced
        variables = ()
        log = remote_sync.download_changes(
            spark, given.server, given.forms, known, form_fields, **access
        )
    else:
        raise SystemExit("--server needs --forms")
    csv_path = given.csv or f"{given.output}/{given.table}.csv"
    return run(
        log,
        forms=given.forms,
        csv_path=csv_path,
        force=given.force,
        variables=variables,
    )


def _template(spark: SparkSession, given: Arguments) -> object:
    """Draft each form's configuration from its latest trees and survey."""
    files = read_table(spark, given.data, "dataset_files")
    return authoring.write_config_template(
        files, _load_survey(spark, given), given.output
    ).root


def _validate(spark: SparkSession, given: Arguments) -> object:
    """Check the configuration against the dataset's trees or two tree files, and fail on any fault."""
    config = Configuration.read(spark, given.data)
    if given.urban or given.rural:
        files = _load_tree_files(spark, given)
        require_trees(files)
        run = authoring.write_validation(
            config.of_forms(files), files, given.output, LOOSE_VERSION
        )
    else:
        run = authoring.write_validation(
            config, *_read(spark, given, "dataset_files"), given.output, given.version
        )
    if run.n_rows("faults"):
        raise SystemExit(f"{run.n_rows('faults')} faults; see {run.root}")
    return run.root


def _onboard(spark: SparkSession, given: Arguments) -> object:
    """Take on a survey with two tree files: template, validation, segments and a report on each question."""
    config = Configuration.read(spark, given.data)
    return onboarding.onboard_survey(
        _load_survey(spark, given), config, _load_tree_files(spark, given), given.output
    ).root


def _diagram(spark: SparkSession, given: Arguments) -> object:
    """Draw the trees of one dataset version, or of all."""
    return authoring.write_tree_diagrams(
        *_read(spark, given, "dataset_files"), given.output, given.version
    ).root


def _questionnaire(spark: SparkSession, given: Arguments) -> object:
    """Compile trees and configuration into each form's questionnaire, and draw it."""
    files = read_table(spark, given.data, "dataset_files")
    config = Configuration.read(spark, given.data)
    has_survey = given.survey or exists(spark, _get_survey_path(given))
    variables = Variables.of(_load_survey(spark, given)) if has_survey else Variables()
    return authoring.write_questionnaire(
        files,
        config,
        given.output,
        given.tool_version,
        given.version,
        _build_form_settings(given),
        variables=variables,
    ).root


def _score(spark: SparkSession, given: Arguments) -> object:
    """Apply the questionnaires to all respondents."""
    respondents = _load_survey(spark, given)
    files = read_table(spark, given.data, "dataset_files")
    screenings = (
        read_table(spark, given.data, "screenings") if given.screening else None
    )
    config = Configuration.read(spark, given.data)
    settings = _build_form_settings(given)
    return scoring.write_scored_respondents(
        respondents,
        files,
        config,
        given.output,
        given.tool_version,
        given.version,
        settings,
        screenings,
    ).root


def _train(spark: SparkSession, given: Arguments) -> object:
    """Learn new urban and rural trees from the labelled respondents."""
    store = TableStore(spark, given.output)
    survey = _load_survey(spark, given)
    modelling.train_trees(survey, store, given.max_depth, Variables.of(survey))
    return store.info["model_folder"]


def _stream(spark: SparkSession, given: Arguments) -> object:
    """Keep tables current from the Parquet files that arrive in an inbox."""
    match given.job:
        case "sync":
            start = partial(
                submissions.start_sync,
                form_fields=read_table(spark, given.data, "form_fields"),
            )
        case "segment-counts":
            forest = load_current_forest(spark, given.data)
            start = partial(
                submissions.start_segment_counts,
                forest=forest,
                threshold=given.low_confidence_threshold,
            )
        case "field-activity":
            start = submissions.start_field_activity
        case "exports":
            start = partial(
                exports.start_intake,
                form_fields=read_table(spark, given.data, "form_fields"),
            )
        case _:
            start = partial(
                interviews.start_outcomes, forest=load_current_forest(spark, given.data)
            )
    arriving = read_inbox(spark, given.inbox, STREAM_INPUTS[given.job])
    start(arriving, given.output, interval=given.interval).awaitTermination()
    return given.output


def _query(spark: SparkSession, given: Arguments) -> object:
    """Write the result of a ready-made query to a new Parquet folder."""
    all_queries()[given.name](spark, given.data).write.parquet(given.output)
    return given.output


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fieldstrata", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable[[SparkSession, Arguments], object], survey: bool = False
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        command.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        command.add_argument("--output", required=True, help="the folder to write to")
        if survey:
            command.add_argument(
                "--survey",
                help="a Parquet survey with any variables; by default the respondents",
            )
        command.set_defaults(run=run)
        return command

    command = add(_sync)
    command.add_argument(
        "--forms", type=int, nargs="+", help="form ids; by default all"
    )
    command.add_argument("--table", default=DEFAULT_TABLE)
    command.add_argument(
        "--csv", help="the folder for the CSV export; by default <output>/<table>.csv"
    )
    command.add_argument(
        "--server",
        help="fetch from this URL, with {form_id}, {is_deleted} and {since} in it",
    )
    command.add_argument(
        "--database",
        action="store_true",
        help=f"keep the table in the database at {URL_SETTING}",
    )
    command.add_argument(
        "--force", action="store_true", help="reload everything, ignoring the cursors"
    )

    add(_template, survey=True)
    validate = add(_validate)
    validate.add_argument(
        "--version", help="the dataset version; by default the latest"
    )
    for command in (validate, add(_onboard, survey=True)):
        for stratum in STRATA:
            command.add_argument(
                f"--{stratum}",
                help=f"the {stratum} tree file, or with {{form_id}} one per form",
            )
        command.add_argument(
            "--form", type=int, help="the form that the tree files belong to"
        )
    add(_diagram).add_argument("--version", help="the dataset version; by default all")

    for command in (add(_questionnaire, survey=True), add(_score, survey=True)):
        command.add_argument(
            "--tool-version",
            required=True,
            help="the version under which the run is kept",
        )
        command.add_argument(
            "--version", help="the dataset version; by default the latest"
        )
        for setting in fields(FormSettings):
            kind = (
                {"action": argparse.BooleanOptionalAction}
                if setting.type is bool
                else {"type": setting.type}
            )
            command.add_argument(
                f"--{setting.name.replace('_', '-')}", default=setting.default, **kind
            )

    add(_train, survey=True).add_argument("--max-depth", type=int, default=5)

    command = add(_stream)
    command.add_argument("job", choices=STREAM_INPUTS)
    command.add_argument("--inbox", required=True)
    command.add_argument(
        "--interval",
        help='such as "1 minute"; by default the job ends when it has caught up',
    )
    command.add_argument("--low-confidence-threshold", type=float, default=0.0)

    add(_query).add_argument("name", choices=all_queries(), metavar="name")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    given = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    print(given.run(SparkSession.getActiveSession() or start_session(), given))
