"""Retail data model: customer and order schemas, validation rules, feeds and the gold summary."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.functions.columns import total
from cupel.operators.changes import ChangeFeed
from cupel.operators.entities import Entity
from cupel.operators.frames import trim_columns
from cupel.operators.joins import aggregate_join, lookup_join
from cupel.operators.rules import Rule, RuleSet, Severity
from cupel.streaming.changes import ChangeJob, TrackedHistory
from cupel.streaming.ingest import EvolvingFeed

# Cities per region, matched exactly. Any other city maps to UNKNOWN_REGION.
REGION_CITIES = {"NO": ("Oslo", "Bergen", "Trondheim")}
UNKNOWN_REGION = "UNKNOWN"

SUMMARY_TABLE = "customer_order_summary"

# Catalog descriptions for the tables written by the refresh.
DESCRIPTIONS = {
    "customers_bronze": "Raw customer data",
    "customers_silver": "Validated customers",
    "customers_rejected": "Rejected customer rows with reason and severity",
    "orders_bronze": "Raw orders data",
    "orders_silver": "Validated orders",
    "orders_rejected": "Rejected orders with reason and severity",
    SUMMARY_TABLE: "Gold customer order summary",
    "customers_cdc_bronze": "Raw CDC events for customers",
    "customers_current": "Current customer state",
}

# Allowlist of gold columns; a new silver column is excluded until it is added here.
SUMMARY_COLUMNS = [
    "customer_id",
    "customer_name",
    "city",
    "region",
    "order_count",
    "total_amount",
]

# Decimal types for summed amounts and for grand totals of those sums.
TOTAL_TYPE = "decimal(20,2)"
GRAND_TOTAL_TYPE = "decimal(30,2)"


def _schema(**types: str) -> StructType:
    schema = StructType()
    for name, data_type in types.items():
        schema.add(name, data_type)
    return schema


# Source file schemas.
CUSTOMER_SCHEMA = _schema(
    customer_id="long", customer_name="string", city="string", customer_email="string"
)
ORDER_SCHEMA = _schema(
    order_id="long", customer_id="long", amount="decimal(10,2)", city="string"
)
CHANGE_SCHEMA = StructType(
    [*CUSTOMER_SCHEMA, *_schema(change_type="string", sequence_num="long")]
)


def required(column: str, severity: Severity) -> Rule:
    """Build a not-null rule named ``valid_<column>``."""
    return Rule(f"valid_{column}", f"{column} IS NOT NULL", severity)


# Active validation rules, in declaration order.
CUSTOMER_RULES = RuleSet(
    [
        required("customer_id", Severity.CRITICAL),
        required("customer_name", Severity.BUSINESS_INVALID),
    ],
    version="1.0",
)
ORDER_RULES = RuleSet(
    [
        required("order_id", Severity.CRITICAL),
        required("customer_id", Severity.CRITICAL),
        required("amount", Severity.BUSINESS_INVALID),
    ],
    version="1.0",
)


def map_city_to_region(
    city: Column, regions: Mapping[str, Sequence[str]] = REGION_CITIES
) -> Column:
    """Map a city to its region code by exact match, defaulting to ``UNKNOWN_REGION``."""
    return F.coalesce(
        *(F.when(city.isin(*cities), code) for code, cities in regions.items()),
        F.lit(UNKNOWN_REGION),
    )


def with_region(df: DataFrame, city: str = "city") -> DataFrame:
    """Add ``region`` using the static ``REGION_CITIES`` mapping."""
    return df.withColumn("region", map_city_to_region(F.col(city)))


def with_configured_region(df: DataFrame, city_regions: DataFrame) -> DataFrame:
    """Add ``region`` from a lookup table with one ``region_code`` per ``city``."""
    joined = lookup_join(df, city_regions.select("city", "region_code"), ["city"])
    other_columns = (name for name in df.columns if name != "region")
    return joined.select(
        *other_columns, F.coalesce("region_code", F.lit(UNKNOWN_REGION)).alias("region")
    )


def trim_customers(customers: DataFrame) -> DataFrame:
    """Trim the customer name and city. Email addresses, like all order columns, are left untrimmed."""
    return trim_columns(customers, ["customer_name", "city"])


def prepare_customers(customers: DataFrame) -> DataFrame:
    """Prepare customers for silver: trim name and city, then derive the region from the trimmed city."""
    return with_region(trim_customers(customers))


CUSTOMERS = Entity(
    "customers", "customer_id", CUSTOMER_SCHEMA, CUSTOMER_RULES, prepare_customers
)
ORDERS = Entity("orders", "order_id", ORDER_SCHEMA, ORDER_RULES, with_region)
ENTITIES = (CUSTOMERS, ORDERS)

CUSTOMER_CHANGES = ChangeFeed(
    keys=["customer_id"],
    sequence="sequence_num",
    payload=["customer_name", "city", "customer_email"],
    delete_when="change_type = 'DELETE'",
)
CUSTOMER_CHANGE_JOB = ChangeJob(
    CHANGE_SCHEMA,
    CUSTOMER_CHANGES,
    "customers_cdc_bronze",
    "customers_current",
    DESCRIPTIONS,
)
CITY_HISTORY = TrackedHistory(
    "customer_city_history", CUSTOMER_CHANGES, tracked=["city"]
)

ORDER_FEED = EvolvingFeed(
    "order_feed",
    hints="order_id string, customer_id string, amount decimal(10,2), order_date date",
    rules=RuleSet([required("order_id", Severity.BUSINESS_INVALID)]),
)


def aggregate_order_totals(orders: DataFrame) -> DataFrame:
    """Compute ``order_count`` and the exact ``total_amount`` per customer ID."""
    return orders.groupBy("customer_id").agg(*order_measures())


def order_measures(count_alias: str = "order_count") -> list[Column]:
    """Return aggregates for the order count and ``total_amount``, which is zero if all amounts are null."""
    return [
        F.count("*").alias(count_alias),
        total("amount", TOTAL_TYPE).alias("total_amount"),
    ]


def with_order_totals(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Add order totals to every customer row. Totals are null for customers without orders.

    Orders are pre-aggregated before the shuffle to avoid skew: a customer with a third of all orders is still a
    single row in the join.
    """
    return aggregate_join(customers, aggregate_order_totals(orders), ["customer_id"])


def fill_missing_totals(customers: DataFrame) -> DataFrame:
    """Replace null totals with zero, preserving the column types."""
    return customers.fillna(0, ["order_count", "total_amount"])


def build_customer_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Build the gold summary from silver customers and orders. Orders with no matching customer are excluded."""
    return fill_missing_totals(with_order_totals(customers, orders)).select(
        *SUMMARY_COLUMNS
    )
