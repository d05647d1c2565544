"""DuckDB SQL equivalents of the jobs in :mod:`roadpanel.plans.profiling`."""

from itertools import combinations

from roadpanel.layout import CLASS_CODES
from roadpanel.plans.sql_fragments import (
    CASUALTY_SUMMARY,
    COUNTS,
    MEASURES,
    OBSERVED,
    cells,
    each,
    grid_bin,
    rate_inputs_within_fences,
    union_all,
)

DESCRIBE_COLUMNS = f"""
SELECT column_name, if(column_name = 'accident_rate', 'double', 'int') AS data_type,
       count(value) AS n, count(*) - n AS n_missing, avg(value) AS mean,
       stddev_samp(value) AS std_dev, min(value) AS min_value, max(value) AS max_value
FROM {cells(OBSERVED, MEASURES + CLASS_CODES)}
GROUP BY column_name"""

AUTHORITY_YEAR_SUMMARY = f"""
SELECT authority_id, year, {CASUALTY_SUMMARY} FROM {OBSERVED} GROUP BY authority_id, year"""

CONSTANT_COLUMNS = f"""
SELECT district_id, column_name, any_value(value) AS value, count(value) AS n
FROM {cells("observations", COUNTS, "district_id,")} AS cell
GROUP BY district_id, column_name
HAVING n > 1 AND count(DISTINCT cell.value) = 1"""

IQR_FENCES = f"""
WITH cell AS {cells(OBSERVED, MEASURES)},
fences AS (
    SELECT column_name, count(value) AS n, quantile_cont(value, 0.25) AS q1,
           quantile_cont(value, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS lower_fence,
           q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM cell GROUP BY column_name)
SELECT fences.*, count(*) FILTER (value < lower_fence OR value > upper_fence) AS n_outside
FROM fences JOIN cell USING (column_name)
GROUP BY ALL"""

IQR_FILTER = f"""
SELECT row_id, authority_id, district_id, vct_vehicle, no_issue_warn_8_14pt
FROM observations
QUALIFY {rate_inputs_within_fences("PARTITION BY authority_id")}"""

CORRELATION_MATRIX = f"""
WITH cell AS {cells(OBSERVED, MEASURES, "row_id,")},
pair AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b,
           if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
    FROM cell a JOIN cell b ON a.row_id = b.row_id AND a.column_name < b.column_name)
SELECT column_a, column_b, count(x) AS n,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r
FROM pair
GROUP BY column_a, column_b"""

TOP_CORRELATES_BY_AUTHORITY = f"""
SELECT authority_id,
       (row_number() OVER (PARTITION BY authority_id ORDER BY round(abs(r), 6) DESC, feature))::INT
           AS place,
       feature, n, r
FROM (SELECT authority_id, column_name AS feature, count(*) AS n, corr(value, accident_rate) AS r
      FROM {cells(OBSERVED, COUNTS, "authority_id, accident_rate,")}
      WHERE value IS NOT NULL AND accident_rate IS NOT NULL
      GROUP BY authority_id, column_name
      HAVING count(DISTINCT value) > 1 AND count(DISTINCT accident_rate) > 1)
QUALIFY place <= 10"""

_PLOTTED = (*COUNTS[:5], "accident_rate")
_PAIR_CELLS = union_all(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, bin_{a} AS bin_a, bin_{b} AS bin_b,
               count(*) AS n, avg(accident_rate) AS mean_rate
        FROM binned GROUP BY bin_{a}, bin_{b}""" for a, b in combinations(_PLOTTED, 2)
)
PAIR_DENSITY = f"""
WITH binned AS MATERIALIZED (
    SELECT accident_rate,
           {each(grid_bin("@", "min(@) OVER ()", "max(@) OVER ()") + " AS bin_@", _PLOTTED)}
    FROM {OBSERVED} WHERE {each("@ IS NOT NULL", _PLOTTED, " AND ")})
{_PAIR_CELLS}"""
