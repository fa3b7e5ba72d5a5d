"""Reports on the evolving order feed: its files, its schema and the orders in it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType

from cupel.functions.casts import parse
from cupel.functions.times import week_start
from cupel.operators.changes import IS_DELETED
from cupel.operators.evolution import FeedSchema
from cupel.operators.frames import union_all
from cupel.operators.joins import as_of_join, lookup_join
from cupel.operators.rescue import RESCUED_DATA_COLUMN
from cupel.operators.statistics import compute_distribution_drift
from cupel.operators.windows import (
    running_frame,
    unbounded_frame,
    with_row_numbers,
    with_running_aggregates,
)
from cupel.plans.retail import CUSTOMER_CHANGES, ORDER_FEED, order_measures
from cupel.sources.declared_csv import LANDED_AT, SOURCE_FILE
from cupel.sources.headed_csv import (
    CsvFileSet,
    filter_non_blank_lines,
    explode_header_columns,
)
from cupel.sources.scratch import materialize

# Candidate types for inference, narrowest first, keyed by the column that counts the values parsable as that type.
_CANDIDATE_TYPES = {
    "integer_values": LongType(),
    "decimal_values": DecimalType(10, 2),
    "date_values": DateType(),
}


def parse_with_schema_hints(files: CsvFileSet, *string_columns: str) -> DataFrame:
    """Parse the files into the feed's hinted columns, any extra ``string_columns`` and ``_rescued_data``."""
    hints = ", ".join(
        [ORDER_FEED.hints, *(f"{name} string" for name in string_columns)]
    )
    return FeedSchema.from_hints(hints).read(files)


def get_clean_orders(files: CsvFileSet, *string_columns: str) -> DataFrame:
    """Return the records from :func:`parse_with_schema_hints` that qualify for the clean table."""
    return ORDER_FEED.clean(parse_with_schema_hints(files, *string_columns))


def build_schema_history(files: CsvFileSet) -> DataFrame:
    """Report each header column's type, the file that introduced it, its file coverage and its populated value count."""
    column_arrivals = (
        explode_header_columns(files.headers)
        .groupBy("column_name", "landed_at")
        .agg(F.min("file_name").alias("first_file"), F.count("*").alias("files_then"))
    )
    first_seen = column_arrivals.groupBy("column_name").agg(
        F.min(F.struct("landed_at", "first_file", "files_then")).alias("first"),
        F.sum("files_then").alias("files_with"),
    )
    file_counts = with_running_aggregates(
        files.headers.groupBy("landed_at").count(),
        [],
        ["landed_at"],
        lambda window: {
            "later_files": F.sum("count").over(unbounded_frame(window))
            - F.sum("count").over(running_frame(window))
        },
        carry={"count": F.sum},
        sample_from=files.headers,
    )
    value_counts = (
        files.cells().groupBy("column_name").agg(F.count("*").alias("filled_values"))
    )
    hints = FeedSchema.from_hints(ORDER_FEED.hints).columns
    hinted_type = F.coalesce(
        *(
            F.when(F.col("column_name") == name, hints[name].dataType.simpleString())
            for name in hints
        )
    )
    return (
        first_seen.select("column_name", "first.*", "files_with")
        .join(file_counts, "landed_at")
        .join(value_counts, "column_name", "left")
        .select(
            "column_name",
            F.coalesce(hinted_type, F.lit("string")).alias("data_type"),
            hinted_type.isNotNull().alias("hinted"),
            "first_file",
            F.col("landed_at").alias("first_landed_at"),
            "files_with",
            F.expr("later_files - (files_with - files_then) AS later_files_without"),
            F.coalesce("filled_values", F.lit(0)).alias("filled_values"),
        )
    )


def propose_types(files: CsvFileSet, min_percent: int = 95) -> DataFrame:
    """Infer the narrowest type that parses at least ``min_percent`` percent of each unhinted column's values.

    Digit strings with a leading zero are treated as codes, because a numeric cast would drop the zero.
    """
    text = F.col("text")
    has_leading_zero = text.rlike(r"\A[+-]?0[0-9]")
    type_checks = {
        name: parse(text, data_type).isNotNull()
        & (F.lit(data_type == DateType()) | ~has_leading_zero)
        for name, data_type in _CANDIDATE_TYPES.items()
    }
    counts = (
        union_all(
            [files.cells(), explode_header_columns(files.headers).select("column_name")]
        )
        .filter(
            ~F.col("column_name").isin(*FeedSchema.from_hints(ORDER_FEED.hints).columns)
        )
        .groupBy("column_name")
        .agg(
            F.count(text).alias("filled_values"),
            *(F.count_if(check).alias(name) for name, check in type_checks.items()),
        )
    )

    def build_suggestion(type_name: str, count_column: str) -> Column:
        return F.struct(
            F.lit(type_name).alias("suggested_type"),
            F.expr(f"filled_values - {count_column} AS would_rescue"),
        )

    candidates = (
        F.when(
            F.expr(f"{name} > 0 AND {name} * 100 >= filled_values * {min_percent}"),
            build_suggestion(data_type.simpleString(), name),
        )
        for name, data_type in _CANDIDATE_TYPES.items()
    )
    suggestion = F.coalesce(*candidates, build_suggestion("string", "filled_values"))
    return counts.withColumn("chosen", suggestion).select(*counts.columns, "chosen.*")


def audit_files(lines: DataFrame) -> DataFrame:
    """Report each landed file's clean, rescued and dropped row counts, and the earlier file it duplicates, if any."""
    files = CsvFileSet.from_lines(lines)
    is_rescued = F.isnotnull(RESCUED_DATA_COLUMN)
    is_valid = ORDER_FEED.rules.accepts()
    outcome_counts = (
        parse_with_schema_hints(files)
        .groupBy(F.col(SOURCE_FILE).alias("file_name"))
        .agg(
            F.count_if(~is_rescued & is_valid).alias("clean_rows"),
            F.count_if(is_rescued).alias("rescued_rows"),
            F.count_if(~is_rescued & ~is_valid).alias("dropped_rows"),
        )
    )
    file_metadata = files.headers.select("file_name", "landed_at", "records")
    digests = file_metadata.filter("records > 0").join(
        _compute_ordered_digests(lines), "file_name"
    )
    originals = digests.groupBy("digest").agg(
        F.min(F.struct("landed_at", "file_name"))["file_name"].alias("copy_of")
    )
    duplicates = (
        lookup_join(digests, originals, ["digest"])
        .filter("copy_of <> file_name")
        .select("file_name", "copy_of")
    )
    return (
        file_metadata.join(outcome_counts, "file_name", "left")
        .fillna(0)
        .join(duplicates, "file_name", "left")
    )


def _compute_ordered_digests(lines: DataFrame) -> DataFrame:
    """Compute an order-sensitive 120-bit ``digest`` of the lines of each potential duplicate file.

    Numbering a file's lines requires shuffling them. An order-independent checksum does not, so it is used first to
    filter out files whose checksum is unique.
    """
    non_blank_lines = filter_non_blank_lines(lines).drop("landed_at")
    checksum = F.sum(F.xxhash64("line_text").cast("decimal(20,0)")).alias("checksum")
    checksums = materialize(non_blank_lines.groupBy("file_name").agg(checksum))
    candidate_files = checksums.join(
        checksums.groupBy("checksum").count().filter("count > 1"),
        "checksum",
        "left_semi",
    )
    candidate_lines = lookup_join(
        non_blank_lines, candidate_files.select("file_name"), ["file_name"], "left_semi"
    )
    numbered = with_row_numbers(candidate_lines, ["file_name"], ["line_no"])
    hashed = numbered.select(
        "file_name", F.sha2(F.concat_ws(":", "place", "line_text"), 256).alias("hex")
    )
    digest_parts = (
        F.bit_xor(F.conv(F.substring("hex", start, 15), 16, 10).cast("bigint"))
        for start in (1, 16)
    )
    return materialize(
        hashed.groupBy("file_name").agg(F.concat_ws(":", *digest_parts).alias("digest"))
    )


def lateness(orders: DataFrame) -> DataFrame:
    """Aggregate clean orders by days between order date and landing, with the cumulative share of orders."""
    totals_by_delay = (
        orders.filter("order_date IS NOT NULL")
        .groupBy(
            F.datediff(F.col(LANDED_AT).cast("date"), "order_date").alias("days_late")
        )
        .agg(*order_measures())
    )
    # An unpartitioned window is safe at any volume: there is only one row per distinct delay.
    window = Window.orderBy("days_late")
    share = F.sum("order_count").over(running_frame(window)) / F.sum(
        "order_count"
    ).over(unbounded_frame(window))
    return totals_by_delay.withColumn("cumulative_share", share)


def amount_drift(orders: DataFrame) -> DataFrame:
    """Measure week-over-week drift in the distribution of order amounts, on a scale from 0 to 1."""
    weekly_amounts = orders.select(
        week_start(F.col("order_date")).alias("week_start"), "amount"
    )
    drift = compute_distribution_drift(
        weekly_amounts, "week_start", F.date_add("week_start", 7), "amount"
    )
    return drift.withColumnRenamed("row_count", "order_count")


def with_customer_as_known(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Join each clean order to its customer's state as of the order's landing time, based on usable change events."""
    customer_states = events.select(
        F.concat(F.lit("C"), F.col("customer_id").cast("string")).alias("customer_id"),
        "landed_at",
        F.struct(*CUSTOMER_CHANGES.ranking).alias("winner"),
    )
    facts = orders.select(
        "order_id", "customer_id", "amount", F.col(LANDED_AT).alias("landed_at")
    )
    latest_event = F.col("winner")
    is_active = ~latest_event[IS_DELETED]
    return as_of_join(
        facts, customer_states, ["customer_id"], "landed_at", "winner"
    ).select(
        *facts.columns,
        F.when(latest_event.isNull(), "unknown")
        .when(is_active, "live")
        .otherwise("deleted")
        .alias("customer_status"),
        *(
            F.when(is_active, latest_event[name]).alias(name)
            for name in ("customer_name", "city")
        ),
    )
