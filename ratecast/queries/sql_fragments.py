"""DuckDB SQL fragments shared by several queries."""

_MONTH_PATTERN = (
    "jan(uary)?|feb(ruary)?|mar(ch)?|apr(il)?|may|june?|july?|aug(ust)?|sep(tember)?|oct(ober)?|"
    "nov(ember)?|dec(ember)?"
)


def sql_list(values) -> str:
    """Format strings as a comma-separated list of SQL literals."""
    return ", ".join(f"'{value}'" for value in values)


def finite_sql(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def number_sql(expr: str) -> str:
    """Return SQL that parses a string as a finite decimal number, or null if invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {finite_sql(f'TRY_CAST({expr} AS DOUBLE)')} END"


def signed_number_sql(expr: str) -> str:
    """Return SQL that strips plus signs from a string and parses it as a number, or null if invalid."""
    return number_sql(f"replace({expr}, '+', '')")


def direction_sql(change: str) -> str:
    """Return SQL that maps the sign of a rate change to 'raise', 'hold' or 'cut'."""
    return f"CASE WHEN {change} > 0 THEN 'raise' WHEN {change} = 0 THEN 'hold' WHEN {change} < 0 THEN 'cut' END"


def month_name_date_sql(expr: str) -> str:
    """Return SQL that parses a string like '4 Jun 2019' as a date, or null if invalid."""
    is_valid = f"regexp_full_match({expr}, '(?i) *[0-9][0-9]? ({_MONTH_PATTERN}) [0-9]{{4}} *') AND {expr} NOT LIKE '%0000%'"
    return f"CASE WHEN {is_valid} THEN try_strptime(trim({expr}), ['%d %b %Y', '%d %B %Y'])::DATE END"


def utc_day_sql(epoch_ns: str) -> str:
    """Return SQL that converts Unix epoch nanoseconds to a UTC date."""
    return f"(DATE '1970-01-01' + ({epoch_ns} // 86400000000000 - ({epoch_ns} % 86400000000000 < 0)::INT)::INT)"


def asof_joins_sql(series_names) -> str:
    """Return left as-of join clauses from the decisions alias `d` to each given series in the `daily` relation."""
    return " ".join(
        f"ASOF LEFT JOIN (SELECT * FROM daily WHERE series = '{name}') {name} "
        f"ON d.economy_id = {name}.economy_id AND d.decision_date >= {name}.obs_date"
        for name in series_names
    )


def describe_sql(source_sql: str, key: str, columns) -> str:
    """Return a query that computes summary statistics for `columns` of `source_sql`, grouped by `key`."""
    return f"""
SELECT {key}, column_name, count(v) AS value_count, avg(v) AS mean_value, stddev_samp(v) AS std_value,
       min(v) AS min_value, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max_value
FROM (SELECT {key}, unnest([{sql_list(columns)}]) AS column_name, unnest([{", ".join(columns)}]) AS v
      FROM ({source_sql}))
GROUP BY ALL
"""
