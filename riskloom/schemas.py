"""The five datasets of the star schema: their columns, types, length limits and keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
DATE = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(15, 2)
MONEY_TOTAL = DecimalType(25, 2)
SCORE = DecimalType(10, 2)
RATIO = DecimalType(6, 3)


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` is the maximum string length in code points."""

    name: str
    data_type: DataType
    max_length: int | None = None
    is_json: bool = False


@dataclass(frozen=True)
class Dataset:
    """A source export and its target warehouse table. The first field is the primary key."""

    name: str
    table: str
    fields: tuple[Field, ...]
    date_column: str | None = None
    value_column: str | None = None
    lookup_columns: tuple[str, ...] = ()
    range_columns: tuple[str, ...] = ()
    audit_columns: tuple[str, ...] = ("created_at",)

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def stored_fields(self) -> list[Field]:
        return [*self.fields, *(Field(name, TIME) for name in self.audit_columns)]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )


PROFILES = Dataset(
    name="customer_profiles",
    table="dim_customer_profiles",
    fields=(
        Field("customer_id", TEXT),
        Field("customer_age", INT),
        Field("annual_income", MONEY),
        Field("employment_status", TEXT, 50),
        Field("account_tenure", INT),
        Field("product_holdings", INT),
        Field("relationship_value", MONEY),
        Field("risk_segment", TEXT, 50),
        Field("behavioral_score", SCORE),
        Field("credit_score", INT),
        Field("city", TEXT, 100),
        Field("last_activity_date", DATE),
    ),
    lookup_columns=("city",),
    range_columns=("behavioral_score", "credit_score", "customer_age"),
    audit_columns=("created_at", "updated_at"),
)

BUREAU = Dataset(
    name="credit_bureau_data",
    table="dim_bureau",
    fields=(
        Field("customer_id", TEXT),
        Field("credit_score", INT),
        Field("credit_history_length", INT),
        Field("number_of_accounts", INT),
        Field("total_credit_limit", MONEY),
        Field("credit_utilization", RATIO),
        Field("payment_history", RATIO),
        Field("public_records", INT),
    ),
    range_columns=("credit_utilization", "payment_history"),
)

APPLICATIONS = Dataset(
    name="credit_applications",
    table="fact_applications",
    fields=(
        Field("application_id", TEXT),
        Field("customer_id", TEXT),
        Field("application_date", DATE),
        Field("loan_amount", MONEY),
        Field("loan_purpose", TEXT, 50),
        Field("employment_status", TEXT, 50),
        Field("annual_income", MONEY),
        Field("debt_to_income_ratio", RATIO),
        Field("credit_score", INT),
        Field("application_status", TEXT, 20),
        Field("default_flag", INT),
    ),
    date_column="application_date",
    value_column="loan_amount",
    lookup_columns=("customer_id", "application_date"),
)

PREDICTIONS = Dataset(
    name="model_predictions",
    table="fact_predictions",
    fields=(
        Field("prediction_id", TEXT),
        Field("model_version", TEXT, 50),
        Field("customer_id", TEXT),
        Field("prediction_date", DATE),
        Field("prediction_type", TEXT, 30),
        Field("risk_score", SCORE),
        Field("fraud_probability", RATIO),
        Field("model_features", TEXT, is_json=True),
        Field("prediction_explanation", TEXT),
        Field("business_decision", TEXT, 50),
        Field("actual_outcome", TEXT, 50),
    ),
    date_column="prediction_date",
    value_column="risk_score",
    lookup_columns=("customer_id", "prediction_date"),
)

TRANSACTIONS = Dataset(
    name="transaction_data",
    table="fact_transactions",
    fields=(
        Field("transaction_id", TEXT),
        Field("customer_id", TEXT),
        Field("transaction_date", TIME),
        Field("amount", MONEY),
        Field("merchant_category", TEXT, 50),
        Field("transaction_type", TEXT, 30),
        Field("location", TEXT, 100),
        Field("device_info", TEXT, 200),
        Field("fraud_flag", INT),
        Field("investigation_status", TEXT, 30),
    ),
    date_column="transaction_date",
    value_column="amount",
    lookup_columns=("customer_id", "transaction_date"),
)

FACT_DATASETS = (APPLICATIONS, PREDICTIONS, TRANSACTIONS)
# Each child's customer_id is a foreign key to profiles, so DATASETS is in load dependency order.
CHILD_DATASETS = (BUREAU, *FACT_DATASETS)
DATASETS = (PROFILES, *CHILD_DATASETS)


@dataclass(frozen=True)
class TransactionColumns:
    """Column name mapping for transactions with a custom schema."""

    key: str = "transaction_id"
    customer: str = "customer_id"
    time: str = "transaction_date"
    amount: str = "amount"
    category: str = "merchant_category"
    location: str = "location"
    flag: str = "fraud_flag"


@dataclass(frozen=True)
class ApplicationColumns:
    """Column name mapping for loan applications with a custom schema."""

    date: str = "application_date"
    amount: str = "loan_amount"
    score: str = "credit_score"
    flag: str = "default_flag"


TRANSACTION_COLUMNS = TransactionColumns()
APPLICATION_COLUMNS = ApplicationColumns()
