"""DuckDB SQL fragments shared by the ``_SQL`` statements."""

from __future__ import annotations


def region(city: str) -> str:
    """Build an expression that maps a city to its region."""
    return f"CASE WHEN {city} IN ('Oslo', 'Bergen', 'Trondheim') THEN 'NO' ELSE 'UNKNOWN' END"


def null_rejection_reason(*columns: str) -> str:
    """Build the rejection reason expression for not-null rules on the given columns."""
    reasons = ", ".join(
        f"if({name} IS NULL, 'VALID_{name.upper()}', NULL)" for name in columns
    )
    return f"concat_ws(', ', {reasons})"


def summary(customers_sql: str, orders_sql: str) -> str:
    """Build the gold summary query from subqueries for validated customers and orders."""
    return f"""
    SELECT customer_id, customer_name, city, {region("city")} AS region,
           coalesce(n, 0) AS order_count, coalesce(total, 0)::DECIMAL(20,2) AS total_amount
    FROM ({customers_sql})
    LEFT JOIN (SELECT customer_id, count(*) AS n, sum(amount) AS total FROM ({orders_sql}) GROUP BY ALL) USING (customer_id)
    """


def integer(text: str) -> str:
    """Build an expression that parses an integer, yielding NULL if it is malformed."""
    return f"if(regexp_full_match({text}, '[+-]?[0-9]+'), try_cast({text} AS BIGINT), NULL)"


def amount(text: str, precision: int = 10) -> str:
    """Build an expression that parses a decimal amount, yielding NULL if it is malformed."""
    return f"if(regexp_full_match({text}, '[+-]?[0-9]+([.][0-9]+)?'), try_cast({text} AS DECIMAL({precision},2)), NULL)"


def day(text: str) -> str:
    """Build an expression that parses an ISO date, yielding NULL if it is malformed."""
    format_check = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} NOT LIKE '0000%'"
    return f"if({format_check}, try_cast({text} AS DATE), NULL)"


def csv_field(name: str) -> str:
    """Build an expression that looks up a field by header name in a :func:`csv_lines` row."""
    return f"fields[list_position(header, '{name}')]"


def csv_lines(table: str) -> str:
    """Build a query that splits non-blank CSV lines into ``fields`` and adds the file's ``header`` (``place`` 0)."""
    return f"""
    SELECT *, first(fields) OVER file AS header, row_number() OVER file - 1 AS place
    FROM (
        SELECT *, list_transform(
            regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
        ) AS fields
        FROM {table} WHERE trim(line_text, ' ') <> ''
    )
    WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
    """


def json_string(document: str, path: str) -> str:
    """Build an expression that extracts the string at a JSON path, yielding NULL for other types."""
    return f"if(json_type({document}, '{path}') = 'VARCHAR', json_extract_string({document}, '{path}'), NULL)"


def json_integer(document: str, path: str) -> str:
    """Build an expression that extracts the integer at a JSON path, yielding NULL for other types."""
    value = f"try_cast(json_extract_string({document}, '{path}') AS BIGINT)"
    return (
        f"if(json_type({document}, '{path}') IN ('BIGINT', 'UBIGINT'), {value}, NULL)"
    )
