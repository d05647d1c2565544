"""SQL fragments shared by the ``*_sql`` modules.

Those modules define each job's expected result in DuckDB SQL, over views named after the input
tables. They favour readability over performance, and the tests compare the Spark jobs against them.
"""

from collections.abc import Iterable

from roadpanel.layout import (
    ACCIDENT_COUNTS,
    CASUALTY_COUNTS,
    CLASS_COUNTS,
    HOLDER_MEASURES,
    HOLDER_TYPES,
    OFFENCE_COUNTS,
    PANEL_COUNTS,
    RATE_INPUTS,
)

COUNTS = PANEL_COUNTS + CLASS_COUNTS
MEASURES = (*COUNTS, "accident_rate")
LANDED_COUNTS = {
    "casualty_counts": CASUALTY_COUNTS,
    "accident_counts": ACCIDENT_COUNTS,
    "offence_points": OFFENCE_COUNTS,
    "licence_holders": (*HOLDER_MEASURES, "exp_lic"),
    "class_licences": CLASS_COUNTS,
    "probation_licences": ("no_probat_new_issue", "no_probat_endorse"),
    "vehicle_involvements": ("no_vehicle",),
}


def each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def union_all(queries: Iterable[str]) -> str:
    """Combine the queries with ``UNION ALL``."""
    return "\nUNION ALL\n".join(queries)


VALID_MONTH = """coalesce(regexp_full_match(trim(yr_mth, ' '), '[0-9]{4}(0[1-9]|1[0-2])')
                          AND trim(yr_mth, ' ') NOT LIKE '0000%', false)"""
PARSE_COUNT = r"""
    CASE WHEN regexp_full_match(replace(@, ',', ''), ' *-?[0-9]+(\.0)? *')
         THEN try_cast(replace(replace(@, ',', ''), '.0', '') AS BIGINT) END"""
BOUNDED_RATE = (
    "least(greatest(coalesce(vct_vehicle / nullif(no_issue_warn_8_14pt, 0), 0), 0), 1)"
)


def reports(table: str, count_columns: Iterable[str] = (), also: str = "") -> str:
    """Build a subquery that filters a landed table to valid months and parses its counts."""
    return f"""(
        SELECT district_id, strptime(trim(yr_mth, ' '), '%Y%m')::DATE AS month_start, {also}
               {each(PARSE_COUNT + " AS @", count_columns or LANDED_COUNTS[table])}
        FROM {table} WHERE {VALID_MONTH})"""


_HOLDER_TYPE = "trim(dri_license_holder_type_code, ' ') AS holder_type,"
PIVOTED_HOLDERS = f"""(
    SELECT district_id, month_start, {", ".join(
        each(f"max({measure}) FILTER (holder_type = '@') AS {measure}_type@", HOLDER_TYPES)
        for measure in HOLDER_MEASURES
    )}
    FROM {reports("licence_holders", also=_HOLDER_TYPE)}
    GROUP BY district_id, month_start
    HAVING count(*) = count(DISTINCT [holder_type]))"""

LATEST_RATE_INPUTS = "(FROM {} FULL JOIN {} USING (district_id, month_start))".format(
    *(
        f"""(SELECT * EXCLUDE received_at FROM {reports(table, [name], "received_at,")}
             QUALIFY row_number() OVER (PARTITION BY district_id, month_start
                                        ORDER BY received_at DESC, {name} DESC NULLS LAST) = 1)"""
        for table, name in zip(
            ("accident_counts", "offence_points"), RATE_INPUTS, strict=True
        )
    )
)


def within_fences(column: str, partition_clause: str = "") -> str:
    """Build a predicate checking that a column is within its window's 1.5 * IQR fences."""
    q1, q3 = (
        f"quantile_cont({column}::DOUBLE, {p}) OVER ({partition_clause})"
        for p in (0.25, 0.75)
    )
    return f"{column} BETWEEN {q1} - 1.5 * ({q3} - {q1}) AND {q3} + 1.5 * ({q3} - {q1})"


def rate_inputs_within_fences(partition_clause: str = "") -> str:
    """Build a predicate checking that both rate inputs are within their window's IQR fences."""
    return " AND ".join(within_fences(name, partition_clause) for name in RATE_INPUTS)


OBSERVED = """(
    SELECT *, year(obs_date)::INT AS year, month(obs_date)::INT AS month
    FROM (SELECT * REPLACE (if(isfinite(accident_rate), accident_rate, NULL) AS accident_rate),
                 CASE WHEN regexp_full_match(date_str, '[0-9]{4}((/[0-9]{1,2}){2}|(-[0-9]{2}){2})')
                      THEN try_strptime(date_str, ['%Y/%m/%d', '%Y-%m-%d'])::DATE END AS obs_date
          FROM observations))"""
HISTORY = f"(FROM {OBSERVED} WHERE year < 2025)"
DATED_RATES = f"""(
    SELECT *, accident_rate AS value FROM {OBSERVED}
    WHERE obs_date IS NOT NULL AND accident_rate IS NOT NULL)"""


def cells(relation: str, columns: Iterable[str], id_columns: str = "") -> str:
    """Build a subquery that unpivots ``columns`` into ``column_name`` and ``value``."""
    select = f"SELECT {id_columns} '@' AS column_name, @ AS value FROM wide"
    return f"(WITH wide AS MATERIALIZED (FROM {relation}) {each(select, columns, ' UNION ALL ')})"


CASUALTY_SUMMARY = """
    count(*) AS n_rows, avg(pds) AS avg_pds, sum(psg)::BIGINT AS total_psg, max(dri) AS max_dri,
    min(t_tfc_acc) AS min_t_tfc_acc, avg(soa_fatal) AS avg_soa_fatal,
    sum(soa_serious)::BIGINT AS total_soa_serious, sum(soa_slight)::BIGINT AS total_soa_slight"""

ERROR_METRICS = """
    count(*) AS n, sqrt(avg((actual - prediction) ** 2)) AS rmse,
    CASE WHEN min(actual) < max(actual)
         THEN 1 - avg((actual - prediction) ** 2) / var_pop(actual) END AS r2"""
VALID_HOLDOUT_SCORES = """(
    FROM score_log WHERE segment = 'holdout' AND isfinite(actual) AND isfinite(prediction))"""


def mean_intervals(relation: str, by: str) -> str:
    """Build a query for each group's mean ``value`` and its 95% confidence interval."""
    return f"""
        SELECT {by}, count(*) AS n, avg(value) AS mean_rate,
               avg(value) - 1.959964 * stddev_samp(value) / sqrt(count(*)) AS ci_low,
               avg(value) + 1.959964 * stddev_samp(value) / sqrt(count(*)) AS ci_high
        FROM {relation} GROUP BY {by}"""


def box_plot_stats(relation: str, by: str) -> str:
    """Build a query for the box plot statistics and mean of ``value`` per group."""
    return f"""
        SELECT {by}, count(*) AS n, quantile_cont(value, 0.25) AS q1,
               quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
               min(value) FILTER (inside) AS whisker_low,
               max(value) FILTER (inside) AS whisker_high,
               count(*) FILTER (NOT inside) AS n_outliers, avg(value) AS mean
        FROM (SELECT *, {within_fences("value", f"PARTITION BY {by}")} AS inside FROM {relation})
        GROUP BY {by}"""


def combined_charts(
    trend_name: str, trend_key: str, relation: str, rolling_rows: str, by: str = ""
) -> str:
    """Union the trend, month and rolling chart queries. A non-empty ``by`` must end in a comma."""
    return f"""
        SELECT '{trend_name}' AS chart, {by} {trend_key}::VARCHAR AS bucket, n, mean_rate AS mean,
               ci_low AS low, NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS q3,
               ci_high AS high
        FROM ({mean_intervals(relation, by + trend_key)})
        UNION ALL
        SELECT 'month', {by} printf('%02d', month), n, mean, whisker_low, q1, median, q3,
               whisker_high
        FROM ({box_plot_stats(relation, by + "month")})
        UNION ALL
        SELECT 'rolling', {by} obs_date::VARCHAR, max(n), max(mean), NULL, NULL, NULL, NULL, NULL
        FROM (SELECT *, count(*) OVER days AS n, avg(value) OVER days AS mean FROM {rolling_rows}
              WINDOW days AS (PARTITION BY {by} true
                              ORDER BY obs_date RANGE INTERVAL 29 DAY PRECEDING))
        GROUP BY {by} obs_date"""


def rolling_mean_per_row(relation: str, id_columns: str, by: str, tie_key: str) -> str:
    """Build a query for each row's 30-day ``n`` and ``rolling_rate``, ending at that row."""
    return f"""
        SELECT {id_columns}, count(value) OVER earlier + count(value) OVER today AS n,
               (coalesce(sum(value) OVER earlier, 0) + coalesce(sum(value) OVER today, 0))
                   / nullif(n, 0) AS rolling_rate
        FROM {relation}
        WINDOW today AS (PARTITION BY {by}, obs_date ORDER BY {tie_key}),
               earlier AS (PARTITION BY {by} ORDER BY obs_date
                           RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)"""


def grid_bin(column: str, low: str, high: str) -> str:
    """Build an expression that assigns each value to one of 20 equal-width bins."""
    bin_index = f"floor(20 * ({column}::DOUBLE - {low}) / ({high} - {low}))"
    return f"if({high} > {low}, least({bin_index}, 19), 0)::INT"
