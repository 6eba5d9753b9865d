"""SQLite's date formatting as a Spark SQL function, so that monthly reports written for SQLite run unchanged."""

from pyspark.sql import SparkSession

# Maps each format specifier to the (start, length) of its field in "yyyy-MM-dd HH:mm:ss".
SPECIFIERS = {
    "Y": (1, 4),
    "m": (6, 2),
    "d": (9, 2),
    "H": (12, 2),
    "M": (15, 2),
    "S": (18, 2),
}


def register_strftime(spark: SparkSession) -> None:
    """Register ``strftime(pattern, moment)`` for the session. Spark inlines it; unsupported specifiers raise errors."""
    format_sql = "pattern"
    for specifier, (start, length) in SPECIFIERS.items():
        format_sql = f"replace({format_sql}, '%{specifier}', substring(CAST(moment AS STRING), {start}, {length}))"
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION strftime(pattern STRING, moment TIMESTAMP_NTZ) RETURNS STRING
        RETURN if(pattern RLIKE '%[^{"".join(SPECIFIERS)}]', raise_error('strftime cannot format ' || pattern), {format_sql})
        """)
