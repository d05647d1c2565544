"""DuckDB SQL equivalents of the jobs in :mod:`roadpanel.plans.preparation`."""

from roadpanel.layout import CLASS_CODES, CODE_INDEXES
from roadpanel.plans.sql_fragments import COUNTS, HISTORY, OBSERVED, cells, each

_NUMERIC = (*COUNTS, "year", "month")

# Both expressions compute their statistics from training rows only (``trains`` is true).
_IMPUTED = "coalesce(@, quantile_disc(@, 0.5) FILTER (trains) OVER ()) AS @"
_SCALED = """
    CASE WHEN min(@) FILTER (trains) OVER () < max(@) FILTER (trains) OVER ()
         THEN (@ - avg(@) FILTER (trains) OVER ()) / stddev_samp(@) FILTER (trains) OVER ()
         ELSE 0::DOUBLE * @ END"""

_TRAIN_ON_HISTORY = f"(SELECT *, year < 2025 AS trains FROM {OBSERVED})"
_TRAIN_ON_LABELLED = f"""(
    SELECT *, year < 2025 AND accident_rate IS NOT NULL AS trains
    FROM {OBSERVED} WHERE obs_date IS NOT NULL)"""


def _with_category_indexes(subquery: str) -> str:
    for code, index in CODE_INDEXES.items():
        subquery = f"""(
            WITH plain AS MATERIALIZED {subquery},
            numbers AS (
                SELECT {code},
                       row_number() OVER (ORDER BY count(*) DESC, {code}::VARCHAR) - 1 AS number
                FROM plain WHERE trains AND {code} IS NOT NULL GROUP BY {code})
            SELECT plain.*, coalesce(number, (SELECT count(*) FROM numbers))::INT AS {index}
            FROM plain LEFT JOIN numbers USING ({code}))"""
    return subquery


FILL_MEDIAN = f"""
SELECT row_id, {each(_IMPUTED, COUNTS)},
       {each("(raw.@ IS NULL AND count(raw.@) OVER () > 0)::INT", COUNTS, " + ")} AS n_filled
FROM (SELECT *, true AS trains FROM observations) AS raw"""

IMPUTE_FROM_TRAINING = f"""
SELECT row_id, obs_date, {each(_IMPUTED, COUNTS)} FROM {_TRAIN_ON_HISTORY} QUALIFY NOT trains"""

_ALL_IMPUTED = f"(SELECT {each(_IMPUTED, _NUMERIC)} FROM (SELECT *, true AS trains FROM {OBSERVED}))"
FEATURE_DISPERSION = f"""
SELECT column_name AS feature, var_samp(value) AS variance, stddev_samp(value) AS std_dev,
       count(value) > 1 AND count(DISTINCT value) = 1 AS is_constant
FROM (SELECT column_name, value::DOUBLE - min(value) OVER (PARTITION BY column_name) AS value
      FROM {cells(_ALL_IMPUTED, _NUMERIC)})
GROUP BY column_name"""

INDEX_CATEGORIES = f"""
SELECT row_id, vehicle_class_code, code, vehicle_class_index, code_index
FROM {_with_category_indexes(_TRAIN_ON_HISTORY)}"""

ASSEMBLE_FEATURES = f"""
SELECT row_id, [{each("@::DOUBLE", _NUMERIC)}] AS features, accident_rate AS label
FROM {OBSERVED}
WHERE {each("@ IS NOT NULL", _NUMERIC, " AND ")}"""

STANDARDIZE_FEATURES = (
    f"SELECT row_id, {each(_SCALED + ' AS @', COUNTS)} FROM {_TRAIN_ON_HISTORY}"
)

PREPARE_MODEL_FEATURES = f"""
SELECT row_id, {each(f"coalesce({_SCALED}, 0) AS @", (*_NUMERIC, *CODE_INDEXES.values()))}
FROM (SELECT * REPLACE ({each(_IMPUTED, COUNTS)}) FROM {_with_category_indexes(_TRAIN_ON_LABELLED)})"""

_MONTHLY_MODE = """(
    SELECT @ FROM past WHERE past.month = months.month AND @ IS NOT NULL
    GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1) AS @"""
FUTURE_FRAME = f"""
WITH past AS {HISTORY},
months AS (SELECT month, {each("avg(@) AS @", COUNTS)} FROM past GROUP BY month)
SELECT make_date(2025, month, 1) AS month_start, 2025 AS year, *, {each(_MONTHLY_MODE, CLASS_CODES)}
FROM months"""
