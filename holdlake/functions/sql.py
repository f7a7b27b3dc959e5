"""DuckDB SQL expressions shared by the queries."""


def day_to_date_sql(column: str) -> str:
    """Return SQL that converts a ``yyyymmdd`` column to a date, or null if it is invalid."""
    return (
        f"(CASE WHEN {column} BETWEEN 10000101 AND 99991231 "
        f"THEN TRY_CAST(format('{{}}-{{}}-{{}}', {column} // 10000, {column} // 100 % 100, "
        f"{column} % 100) AS DATE) END)"
    )


def date_to_day_sql(date: str) -> str:
    """Return SQL that converts a date to a ``yyyymmdd`` integer."""
    return f"CAST(year({date}) * 10000 + month({date}) * 100 + day({date}) AS BIGINT)"


def parse_integer_sql(text: str) -> str:
    """Return SQL that parses an integer field, yielding null if it is malformed or overflows."""
    return (
        f"(CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') "
        f"THEN TRY_CAST(trim({text}) AS BIGINT) END)"
    )


IS_ACTIVITY_FILE = (
    "(starts_with(file_name, 'Holds_activity_for_') AND ends_with(file_name, '.lst'))"
)

BATCH_DATE = """(CASE WHEN regexp_full_match(substr(file_name, 20, 8), '[0-9]{8}')
    THEN TRY_CAST(substr(file_name, 20, 8) AS BIGINT) END)"""

CHECKOUT_DATE = f"""(CASE WHEN checkout_time // 10000 % 100 < 24
        AND checkout_time // 100 % 100 < 60 AND checkout_time % 100 < 60
    THEN {day_to_date_sql("(checkout_time // 1000000)")} END)"""
