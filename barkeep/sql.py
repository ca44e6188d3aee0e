"""Ad hoc SQL over a data folder, with support for SQLite-style window queries."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from barkeep.functions.dates import week_number_sql
from barkeep.sources.tables import InputTables

# Spark SQL equivalents of the strftime date-part format codes.
_STRFTIME_EXPRESSIONS = {
    "%Y": "date_format(date, 'yyyy')",
    "%m": "date_format(date, 'MM')",
    "%d": "date_format(date, 'dd')",
    "%j": "date_format(date, 'DDD')",
    "%w": "CAST(dayofweek(date) - 1 AS string)",
    "%W": f"lpad(CAST({week_number_sql('date')} AS string), 2, '0')",
}


def run_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str,
    parameters: Mapping[str, object] | Sequence[object] = (),
) -> DataFrame:
    """Run `statement` in a session from `create_sql_session`, with named (`:name`) or positional (`?`) parameters.

    Spark binds the values with their Python types, such as `date` and `Decimal`. They are never parsed as SQL.
    """
    bind_values = (
        dict(parameters) if isinstance(parameters, Mapping) else list(parameters)
    )
    return create_sql_session(spark, data_dir).sql(statement, bind_values or None)


def create_sql_session(spark: SparkSession, data_dir: str) -> SparkSession:
    """Create an isolated session with a temporary view for each table in `data_dir`.

    The session defines `strftime(format, date)`, and division by zero returns null instead of raising. Queries are not
    rewritten, so a window over a whole week runs in a single task; the functions in `barkeep.analytics` avoid that.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", "false")
    for name, table in InputTables(session, data_dir).present().items():
        table.createTempView(name)
    function_body = "format"
    for code, expression in _STRFTIME_EXPRESSIONS.items():
        function_body = f"replace({function_body}, '{code}', {expression})"
    session.sql(
        f"CREATE TEMPORARY FUNCTION strftime(format STRING, date DATE) RETURNS STRING RETURN {function_body}"
    )
    return session
