"""The five manually edited sheets that configure each form."""

from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstrata.functions.values import non_blank
from fieldstrata.operators.keyed import latest
from fieldstrata.operators.sizing import lookup
from fieldstrata.sources.tables import read_table

QUESTION_KEY = ("form_id", "variable")

# The question types that must be answered whenever they are shown.
REQUIRED_TYPES = ("integer", "decimal", "select_one", "text")


@dataclass(frozen=True)
class Configuration:
    """The raw configuration sheets. Accessors drop rows with a null key and keep the last row for each key."""

    config_questions: DataFrame
    config_choices: DataFrame
    config_segments: DataFrame
    config_options: DataFrame
    config_settings: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Configuration":
        return cls(*(read_table(spark, data_dir, sheet.name) for sheet in fields(cls)))

    def sheets(self) -> dict[str, DataFrame]:
        """Return the raw sheets by name, for storing alongside the output of a run."""
        return {sheet.name: getattr(self, sheet.name) for sheet in fields(self)}

    def of_forms(self, forms: DataFrame) -> "Configuration":
        """Filter every sheet to the form IDs present in ``forms``."""
        form_ids = forms.select("form_id").distinct()
        return Configuration(
            *(
                lookup(sheet, form_ids, "form_id", "left_semi")
                for sheet in self.sheets().values()
            )
        )

    def questions(self, sheet: str = "main") -> DataFrame:
        return _deduplicate_sheet(
            self.config_questions.filter(F.col("sheet") == sheet), ["variable"]
        )

    def choices(self, sheet: str = "main") -> DataFrame:
        return _deduplicate_sheet(
            self.config_choices.filter(F.col("sheet") == sheet), ["variable", "choice"]
        )

    def choice_lists(self) -> DataFrame:
        """Return each question's distinct choices from the main sheet as a ``choices`` array."""
        main_choices = self.config_choices.filter(
            "sheet = 'main' AND variable IS NOT NULL AND choice IS NOT NULL"
        )
        return main_choices.groupBy(*QUESTION_KEY).agg(
            F.collect_set("choice").alias("choices")
        )

    def segments(self) -> DataFrame:
        return _deduplicate_sheet(self.config_segments, ["segment"])

    def settings(self) -> DataFrame:
        return _deduplicate_sheet(self.config_settings, ["setting"])

    def setting(self, name: str) -> DataFrame:
        """Return each form's value for a setting in a column called ``name``, omitting blank values."""
        setting_rows = self.settings().filter(F.col("setting") == name)
        return setting_rows.select(
            "form_id", non_blank(F.col("setting_value")).alias(name)
        ).dropna()


def _deduplicate_sheet(sheet: DataFrame, key_columns: list[str]) -> DataFrame:
    return latest(
        sheet.dropna(subset=key_columns), ["form_id", *key_columns], ["row_id"]
    )


def localized_label(language: str) -> Column:
    """Return a sheet row's label in ``language``, falling back to English and then to null."""
    return F.coalesce(
        *(non_blank(F.col(f"label_{code}")) for code in dict.fromkeys([language, "en"]))
    )


def label_segments(
    df: DataFrame,
    config: Configuration,
    language: str = "en",
    segment_column: str = "segment",
) -> DataFrame:
    """Add ``segment_label``, falling back to English and then to the segment name."""
    labels = config.segments().select(
        "form_id",
        F.col("segment").alias(segment_column),
        localized_label(language).alias("segment_label"),
    )
    labelled_df = lookup(df, labels, ["form_id", segment_column])
    return labelled_df.withColumn(
        "segment_label", F.coalesce("segment_label", segment_column)
    )


def label_answers(
    df: DataFrame, config: Configuration, variables: Sequence[str], language: str = "en"
) -> DataFrame:
    """Add ``<variable>_label`` for each variable, falling back to English and then to the answer code."""

    def build_label_map(variable: str) -> Column:
        entry = F.when(
            F.col("variable") == variable, F.struct("choice", localized_label(language))
        )
        return F.map_from_entries(F.collect_list(entry)).alias(f"{variable}_label")

    def resolve_label(variable: str) -> Column:
        code = F.col(variable).cast("string")
        return F.coalesce(F.try_element_at(f"{variable}_label", code), code)

    label_maps = (
        config.choices().groupBy("form_id").agg(*map(build_label_map, variables))
    )
    return lookup(df, label_maps, "form_id").withColumns(
        {f"{name}_label": resolve_label(name) for name in variables}
    )
