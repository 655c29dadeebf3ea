"""The lending data model: table names, keys, and the train and test application tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from scorekit.functions.schema import numeric_columns
from scorekit.operators.reshape import (
    align_columns,
    stack_tables,
    unstack_table,
    with_expressions,
)
from scorekit.operators.sampling import holdout_split
from scorekit.runtime.codegen import limit_generated_methods
from scorekit.runtime.parallel import map_concurrently
from scorekit.runtime.workspace import ScratchTable
from scorekit.sources.outputs import Outputs
from scorekit.sources.tables import load_tables, locate_tables

TRAIN = "application_train"
TEST = "application_test"
LATER = "application_later"
BUREAU = "bureau"
BUREAU_BALANCE = "bureau_balance"
PREVIOUS = "previous_application"
POS = "pos_cash_balance"
PAYMENTS = "installments_payments"
CARDS = "credit_card_balance"
INTAKE = "intake_lines"

HISTORY_TABLES = (BUREAU, BUREAU_BALANCE, PREVIOUS, POS, PAYMENTS, CARDS)
# History tables that contain the applicant key.
APPLICANT_HISTORY = (BUREAU, PREVIOUS, POS, PAYMENTS, CARDS)
# Maps each of these to the table holding its incremental rows from a later delivery.
LATER_HISTORY = {name: f"{name}_later" for name in APPLICANT_HISTORY}
# The three application tables, keyed by origin.
APPLICATION_TABLES = {"train": TRAIN, "test": TEST, "later": LATER}

APPLICANT_KEY = "sk_id_curr"
LOAN_KEY = "sk_id_prev"
BUREAU_KEY = "sk_id_bureau"
ID_COLUMNS = (APPLICANT_KEY, LOAN_KEY, BUREAU_KEY)
# 1 if the loan defaulted, else 0.
LABEL = "target"
# 'train' for a labelled applicant, 'test' for one to be scored.
ORIGIN = "origin"

# The first and last of the application form columns.
FORM_RANGE = ("name_contract_type", "amt_req_credit_bureau_year")
# Replaces missing values so that tree models can split on them.
MISSING_SENTINEL = 10000
# Columns with at most this many distinct values are treated as categorical.
LOW_CARDINALITY_THRESHOLD = 30
# Columns with more distinct values than this are treated as continuous and checked for outliers.
HIGH_CARDINALITY_THRESHOLD = 1000

# Columns that are always strings, even in a delivery where they are empty or all digits.
TEXT_COLUMNS = """
    name_contract_type flag_own_car flag_own_realty income_source schooling household_status
    housing_kind occupation employer_sector apply_weekday wall_material emergencystate_mode
    credit_status credit_currency credit_type status decision decline_reason goods_category
    sales_channel contract_status""".split()
KNOWN_TYPES = {
    **dict.fromkeys(TEXT_COLUMNS, "string"),
    **dict.fromkeys(ID_COLUMNS, "bigint"),
    "booked_at": "timestamp_ntz",
}

HOLDOUT_FRACTION = 0.2
HOLDOUT_SEED = 1
VALIDATION_SEED = 10
N_FOLDS = 3


def load_extract(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    column_types: Mapping[str, str] = KNOWN_TYPES,
) -> dict[str, DataFrame]:
    """Load tables for repeated scans. CSV tables are parsed once and staged as temporary Parquet."""
    limit_generated_methods(spark)
    tables = load_tables(spark, data_dir, names, None, column_types)
    paths = locate_tables(spark, data_dir, names)

    def stage_if_csv(name: str) -> DataFrame:
        df = tables[name]
        if not paths[name].lower().endswith(".csv"):
            return df
        return ScratchTable(
            with_expressions(df, {LABEL: f"int({LABEL})"} if name == TRAIN else {})
        ).rows

    return dict(zip(names, map_concurrently(spark, stage_if_csv, names)))


def numeric_features(df: DataFrame) -> list[str]:
    """Return the numeric columns, excluding IDs and the label."""
    return numeric_columns(df, exclude=[*ID_COLUMNS, LABEL])


def report_per_table(
    tables: Mapping[str, DataFrame], report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``report_fn`` to each table and union the results, adding a ``table_name`` column."""
    return stack_tables(
        {name: report_fn(df) for name, df in tables.items()}, "table_name"
    )


def union_applicants(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the three application tables, adding an ``origin`` column."""
    return stack_tables(
        {origin: tables[name] for origin, name in APPLICATION_TABLES.items()}, ORIGIN
    )


def assign_subsets(
    stacked_df: DataFrame, fraction: float, seed: int, held_out: str
) -> DataFrame:
    """Add a ``subset`` column: 'train' or the value of ``held_out`` for labelled applicants, else 'scoring'."""
    split_df = holdout_split(stacked_df, APPLICANT_KEY, fraction, seed, held_out)
    return with_expressions(
        split_df, {"subset": f"if({ORIGIN} = 'test', 'scoring', subset)"}
    )


@dataclass(frozen=True)
class Applications:
    """The labelled (train) and unlabelled (test) applications, which must be transformed identically."""

    train: DataFrame
    test: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Applications":
        return cls.among(load_extract(spark, data_dir, [TRAIN, TEST]))

    @classmethod
    def among(cls, tables: Mapping[str, DataFrame]) -> "Applications":
        return cls(tables[TRAIN], tables[TEST])

    @classmethod
    def unstack(cls, stacked_df: DataFrame) -> "Applications":
        train, test = (
            unstack_table(stacked_df, ORIGIN, origin) for origin in ("train", "test")
        )
        return cls(train, test.drop(LABEL))

    def stacked(self) -> DataFrame:
        """Union both tables, adding an ``origin`` column. The label is null for test rows."""
        return stack_tables({"train": self.train, "test": self.test}, ORIGIN)

    def aligned(self) -> "Applications":
        """Select the columns common to both tables in the same order, keeping the label."""
        return Applications(*align_columns(self.train, self.test, keep=[LABEL]))

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "Applications":
        return Applications(transform(self.train), transform(self.test))

    def write(self, outputs: Outputs) -> "Applications":
        """Write both tables under their input names, so that another job can read the output directory."""
        return Applications(*outputs.tables({TRAIN: self.train, TEST: self.test}))
