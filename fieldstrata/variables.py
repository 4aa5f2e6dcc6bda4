"""Survey and field form variables, grouped by answer type."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, FractionalType, IntegralType, StringType

# Variables of the standard survey, used by the built-in reports.
COUNT_VARIABLES = ("age", "hh_size", "children")
AMOUNT_VARIABLES = ("spend", "savings", "clinic_km")
CODED_VARIABLES = ("livelihood", "education", "water_source")
FLAG_VARIABLES = ("has_phone",)
MULTIPLE_CHOICE_VARIABLES = ("assets",)
FREE_ENTRY_VARIABLES = (*MULTIPLE_CHOICE_VARIABLES, "occupation")

NUMERIC_VARIABLES = COUNT_VARIABLES + AMOUNT_VARIABLES
CATEGORICAL_VARIABLES = CODED_VARIABLES + FLAG_VARIABLES

SURVEY_VARIABLES = NUMERIC_VARIABLES + CATEGORICAL_VARIABLES + FREE_ENTRY_VARIABLES

# The field form must ask for the stratum, whereas surveys get it from their sampling frame.
LOCATION = "location"
FIELD_VARIABLES = (LOCATION, *SURVEY_VARIABLES)

STRATA = ("rural", "urban")

# Survey metadata columns, as opposed to answers.
SAMPLING_FRAME_COLUMNS = (
    "respondent_id",
    "form_id",
    "version_name",
    "strata",
    "district",
    "cluster_id",
    "weight",
    "known_segment",
)


class Variables(NamedTuple):
    """The variables that trees can split on and options can modify. Defaults to those of the standard survey."""

    counts: tuple[str, ...] = COUNT_VARIABLES
    amounts: tuple[str, ...] = AMOUNT_VARIABLES
    codes: tuple[str, ...] = CODED_VARIABLES
    flags: tuple[str, ...] = FLAG_VARIABLES

    @property
    def numeric(self) -> tuple[str, ...]:
        return self.counts + self.amounts

    @property
    def categorical(self) -> tuple[str, ...]:
        return self.codes + self.flags

    @classmethod
    def of(cls, survey: DataFrame) -> "Variables":
        """Infer a survey's variables from its column data types."""
        answer_fields = [
            field
            for field in survey.schema
            if field.name not in SAMPLING_FRAME_COLUMNS + FREE_ENTRY_VARIABLES
        ]
        data_types = IntegralType, FractionalType, StringType, BooleanType
        return cls(
            *(
                tuple(
                    field.name
                    for field in answer_fields
                    if isinstance(field.dataType, data_type)
                )
                for data_type in data_types
            )
        )
