"""DuckDB SQL equivalents of the phone specification queries."""

from collections.abc import Iterable

_MARKETS = ("pakistan", "india", "china", "usa", "dubai")
_PRICE_COLUMNS = tuple(f"launched_price_{market}" for market in _MARKETS)
_CATEGORICAL_COLUMNS = ("company_name", "model_name", "processor")
_QUANTITY_COLUMNS = (
    "mobile_weight",
    "ram",
    "front_camera",
    "back_camera",
    "battery_capacity",
    "screen_size",
)
_NUMERIC_COLUMNS = (*_QUANTITY_COLUMNS, *_PRICE_COLUMNS, "launched_year")
_WHITESPACE_PATTERN = r"[\s\v\x{85}\pZ]"


def _render_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    return separator.join(template.replace("$c", column) for column in columns)


def _strip_patterns_sql(expr: str, *patterns: str) -> str:
    for pattern in patterns:
        expr = f"regexp_replace({expr}, '{pattern}', '', 'g')"
    return expr


def _parse_number_sql(expr: str) -> str:
    number_text = (
        rf"regexp_extract({expr}, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1)"
    )
    return f"if(isfinite(TRY_CAST({number_text} AS DOUBLE)), TRY_CAST({number_text} AS DOUBLE), NULL)"


_MODEL_PARSE_EXPRS = {
    "mobile_weight": _parse_number_sql(_strip_patterns_sql("mobile_weight", "g")),
    "ram": _parse_number_sql(
        _strip_patterns_sql("ram", "GB", "g", ",", _WHITESPACE_PATTERN)
    ),
    "front_camera": _parse_number_sql(r"regexp_extract(front_camera, '\d+')"),
    "back_camera": _parse_number_sql(r"regexp_extract(back_camera, '\d+')"),
    "battery_capacity": _parse_number_sql(
        _strip_patterns_sql("battery_capacity", "mAh", ",")
    ),
    "screen_size": _parse_number_sql(_strip_patterns_sql("screen_size", " inches")),
    **{
        price: _parse_number_sql(_strip_patterns_sql(price, "[^0-9.]"))
        for price in _PRICE_COLUMNS
    },
    "launched_year": "launched_year::DOUBLE",
}

_EXPLORE_PARSE_EXPRS = {
    "mobile_weight": _parse_number_sql(
        rf"regexp_extract({_strip_patterns_sql('mobile_weight', '[^0-9.]')}, '\d+')"
    ),
    "ram": _MODEL_PARSE_EXPRS["ram"],
    "screen_size": _parse_number_sql(
        _strip_patterns_sql("screen_size", "inches", "[\"'']", _WHITESPACE_PATTERN)
    ),
    "battery_capacity": _parse_number_sql(
        rf"regexp_extract({_strip_patterns_sql('battery_capacity', 'mAh', _WHITESPACE_PATTERN)}, '\d+,?')"
    ),
    **{
        price: _parse_number_sql(
            _strip_patterns_sql(price, "PKR", "INR", "CNY", "USD", "AED", ",", " ")
        )
        for price in _PRICE_COLUMNS
    },
}

_MEASURES = (
    "weight",
    "ram_gb",
    "screen_size_inches",
    "battery_mah",
    *(f"{m}_price" for m in _MARKETS),
)

PHONE_PREVIEW = "FROM phone_specs ORDER BY line_no LIMIT 5"

PHONE_COLUMN_PROFILE = """
SELECT column_name, (ordinal_position - 1)::INTEGER AS column_no,
       if(data_type = 'VARCHAR', 'string', lower(data_type)) AS data_type,
       (SELECT count(*) FROM phone_specs) AS row_count, filled_count,
       (SELECT count(*) FROM phone_specs) - filled_count AS missing_count
FROM (UNPIVOT (SELECT count(COLUMNS(* EXCLUDE line_no)) FROM phone_specs)
      ON COLUMNS(*) INTO NAME column_name VALUE filled_count)
JOIN (FROM information_schema.columns WHERE table_name = 'phone_specs') USING (column_name)
"""

PHONE_DUPLICATE_COUNT = """
SELECT *, row_count - distinct_count AS duplicate_count
FROM (SELECT (SELECT count(*) FROM phone_specs) AS row_count, count(*) AS distinct_count
      FROM (SELECT DISTINCT * EXCLUDE line_no FROM phone_specs))
"""

PHONE_DEDUPLICATE = f"""
SELECT min(line_no) AS line_no, * EXCLUDE line_no
FROM (SELECT * REPLACE ({_render_per_column("nullif($c, 'Not available') AS $c", _CATEGORICAL_COLUMNS + _QUANTITY_COLUMNS + _PRICE_COLUMNS)})
      FROM phone_specs)
GROUP BY ALL
"""

PHONE_INCOMPLETE_PRICES = f"""
SELECT *, {_render_per_column("($c IS NULL)::INTEGER", _PRICE_COLUMNS, " + ")} AS missing_count
FROM (SELECT line_no, {_render_per_column("nullif(nullif($c, ''), 'Not available') AS $c", _PRICE_COLUMNS)} FROM phone_specs)
WHERE missing_count > 0
"""

PHONE_PARSE_NUMBERS = f"""
SELECT * REPLACE ({", ".join(f"{sql} AS {name}" for name, sql in _MODEL_PARSE_EXPRS.items())}) FROM phone_specs
"""

PHONE_PARSE_AUDIT = " UNION ALL ".join(f"""
    FROM (SELECT '{name}' AS column_name, {name} AS raw_text, {explore_expr} AS explore_value,
                 {_MODEL_PARSE_EXPRS[name]} AS model_value, count(*) AS row_count
          FROM phone_specs WHERE {name} IS NOT NULL GROUP BY ALL)
    WHERE explore_value IS NULL OR model_value IS NULL OR explore_value <> model_value
    """ for name, explore_expr in _EXPLORE_PARSE_EXPRS.items())

_MODE = "(SELECT $c FROM parsed WHERE $c IS NOT NULL GROUP BY $c ORDER BY count(*) DESC, $c LIMIT 1)"
_SELECT_NULL_COUNT = "SELECT '$c' AS column_name, count(*) - count($c) AS missing_count"

PHONE_FILL_VALUES = f"""
WITH parsed AS ({PHONE_PARSE_NUMBERS})
{_render_per_column(f"{_SELECT_NULL_COUNT}, avg($c) AS fill_number, NULL AS fill_text FROM parsed", _NUMERIC_COLUMNS, " UNION ALL ")}
UNION ALL
{_render_per_column(f"{_SELECT_NULL_COUNT}, NULL, {_MODE} FROM parsed", _CATEGORICAL_COLUMNS, " UNION ALL ")}
"""

PHONE_EXPLORE_CLEAN = f"""
SELECT line_no, {_render_per_column("coalesce($c, avg($c) OVER ()) AS $c", _MEASURES)}
FROM (SELECT line_no, {", ".join(_EXPLORE_PARSE_EXPRS.values())} FROM ({PHONE_DEDUPLICATE}))
     AS parsed (line_no, {", ".join(_MEASURES)})
"""

PHONE_MODEL_CLEAN = f"""
WITH parsed AS ({PHONE_PARSE_NUMBERS})
SELECT min(line_no) AS line_no, * EXCLUDE line_no
FROM (SELECT * REPLACE ({_render_per_column("coalesce($c, avg($c) OVER ()) AS $c", _NUMERIC_COLUMNS)},
                        {_render_per_column(f"coalesce($c, {_MODE}) AS $c", _CATEGORICAL_COLUMNS)})
      FROM parsed)
GROUP BY ALL
"""

_QUARTILES = "quantile_cont($c, 0.25) AS q1, quantile_cont($c, 0.5) AS q2, quantile_cont($c, 0.75) AS q3"

PHONE_DESCRIBE = f"WITH cleaned AS ({PHONE_MODEL_CLEAN})" + _render_per_column(
    f"""
    SELECT '$c' AS column_name, count($c) AS value_count, avg($c) AS mean_value, stddev_samp($c) AS std_dev,
           min($c) AS min_value, {_QUARTILES}, max($c) AS max_value
    FROM cleaned
    """,
    _NUMERIC_COLUMNS,
    "UNION ALL",
)


def _correlations_sql(source_sql: str, columns: Iterable[str]) -> str:
    return f"""
    WITH padded AS (FROM ({source_sql}) UNION ALL BY NAME SELECT NULL AS line_no),
    cells AS (FROM padded UNPIVOT INCLUDE NULLS (v FOR name IN ({", ".join(columns)})))
    SELECT a.name AS column_a, b.name AS column_b, count(a.v + b.v) AS pair_count,
           nullif(corr(a.v, b.v), 'NaN') AS correlation
    FROM cells a JOIN cells b ON a.line_no IS NOT DISTINCT FROM b.line_no
    GROUP BY ALL
    """


PHONE_CORRELATIONS = f"SELECT * EXCLUDE pair_count FROM ({_correlations_sql(PHONE_EXPLORE_CLEAN, _MEASURES)})"

PHONE_PAIRWISE_CORRELATIONS = _correlations_sql(PHONE_PARSE_NUMBERS, _NUMERIC_COLUMNS)


def _histogram_sql(source_sql: str, column: str) -> str:
    return f"""
    WITH sample AS (SELECT {column} AS v FROM ({source_sql})),
    span AS (SELECT min(v) - if(min(v) = max(v), 0.5, 0) AS lo, max(v) + if(min(v) = max(v), 0.5, 0) AS hi
             FROM sample HAVING count(v) > 0),
    bins AS (SELECT n::INTEGER AS bin_no, lo + (n - 1) * (hi - lo) / 20 AS bin_low,
                    lo + n * (hi - lo) / 20 AS bin_high
             FROM (SELECT *, unnest(range(1, 21)) AS n FROM span))
    SELECT *, (SELECT count(*) FROM sample WHERE v >= bin_low AND (v < bin_high OR bin_no = 20)) AS row_count
    FROM bins
    """


def _density_sql(source_sql: str, column: str, x_alias: str) -> str:
    return f"""
    WITH sample AS (SELECT {column} AS v FROM ({source_sql})),
    span AS (SELECT count(v) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) * count(v) ** -0.2 AS h
             FROM sample HAVING min(v) < max(v)),
    grid AS (SELECT *, lo + i * (hi - lo) / 199 AS x FROM (SELECT *, unnest(range(200)) AS i FROM span)),
    curve AS (SELECT *, (SELECT avg(exp(-0.5 * ((x - v) / h) ** 2)) FROM sample) / h / sqrt(2 * pi()) AS y
              FROM grid)
    SELECT i::INTEGER AS point_no, x AS {x_alias}, y AS density, y * n * (hi - lo) / 20 AS scaled_density
    FROM curve
    """


WEIGHT_HISTOGRAM = _histogram_sql(PHONE_EXPLORE_CLEAN, "weight")

WEIGHT_DENSITY_CURVE = _density_sql(PHONE_EXPLORE_CLEAN, "weight", "weight")

PRICE_HISTOGRAM = _histogram_sql(PHONE_MODEL_CLEAN, "launched_price_usa")

PRICE_DENSITY_CURVE = _density_sql(PHONE_MODEL_CLEAN, "launched_price_usa", "price")


def _with_fences_sql(source_sql: str, column: str, group_expr: str) -> str:
    return f"""
    WITH sample AS (SELECT *, {column} AS v, {group_expr} AS g FROM ({source_sql}) WHERE {column} IS NOT NULL)
    SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM sample JOIN (SELECT g, {_render_per_column(_QUARTILES, ["v"])} FROM sample GROUP BY g) USING (g)
    """


_BOX_AGGREGATES = """
    count(v) AS value_count, min(q1) AS q1, min(q2) AS q2, min(q3) AS q3,
    least(min(v) FILTER (v >= lower_fence), min(q1)) AS whisker_low,
    greatest(max(v) FILTER (v <= upper_fence), min(q3)) AS whisker_high,
    count(*) FILTER (v < lower_fence OR v > upper_fence) AS outlier_count
"""
_BATTERIES_WITH_FENCES = _with_fences_sql(
    PHONE_MODEL_CLEAN, "battery_capacity", "company_name"
)

PRICE_BOX_STATS = f"SELECT {_BOX_AGGREGATES} FROM ({_with_fences_sql(PHONE_EXPLORE_CLEAN, 'usa_price', '0')})"

BATTERY_BOX_BY_COMPANY = f"SELECT company_name, {_BOX_AGGREGATES} FROM ({_BATTERIES_WITH_FENCES}) GROUP BY company_name"

BATTERY_OUTLIERS_BY_COMPANY = f"""
SELECT line_no, company_name, battery_capacity, lower_fence, upper_fence
FROM ({_BATTERIES_WITH_FENCES})
WHERE v < lower_fence OR v > upper_fence
"""

PRICE_SCATTER_POINTS = f"WITH cleaned AS ({PHONE_EXPLORE_CLEAN})" + _render_per_column(
    """
    SELECT '$c' AS measure_name, min(line_no) AS first_line_no, $c AS x_value, usa_price,
           count(*) AS row_count
    FROM cleaned WHERE $c IS NOT NULL AND usa_price IS NOT NULL GROUP BY ALL
    """,
    ["weight", "ram_gb", "battery_mah", "screen_size_inches"],
    "UNION ALL",
)

BATTERY_PRICE_POINTS_BY_COMPANY = f"""
SELECT company_name, battery_capacity, launched_price_usa, count(*) AS row_count
FROM ({PHONE_MODEL_CLEAN})
WHERE company_name IS NOT NULL AND battery_capacity + launched_price_usa IS NOT NULL
GROUP BY ALL
"""

_GRID_CELL = """coalesce(floor(($c - min($c) OVER ()) * 50 / nullif(max($c) OVER () - min($c) OVER (), 0)), 0)"""

BATTERY_PRICE_GRID_BY_COMPANY = f"""
SELECT company_name, least(x, 49)::INTEGER AS battery_cell, least(y, 49)::INTEGER AS price_cell,
       count(*) AS row_count
FROM (SELECT company_name, {_render_per_column(_GRID_CELL, ["battery_capacity", "launched_price_usa"])}
      FROM ({PHONE_MODEL_CLEAN})
      WHERE company_name IS NOT NULL AND battery_capacity + launched_price_usa IS NOT NULL)
     AS cells (company_name, x, y)
GROUP BY ALL
"""

_SCALED = "($c - min($c) OVER ()) / coalesce(nullif(max($c) OVER () - min($c) OVER (), 0), 1) AS $c"

PHONE_MIN_MAX_SCALE = f"""
SELECT * REPLACE ({_render_per_column(_SCALED, _QUANTITY_COLUMNS + _PRICE_COLUMNS)}) FROM ({PHONE_MODEL_CLEAN})
"""

_WITH_INDICATORS = f"""
WITH cleaned AS ({PHONE_MODEL_CLEAN}),
indicators AS (
    SELECT name, (row_number() OVER (ORDER BY name) - 1)::INTEGER AS place
    FROM (SELECT 'company_name_' || company_name AS name FROM cleaned
          UNION SELECT 'processor_' || processor FROM cleaned)
    WHERE name IS NOT NULL
)"""

PHONE_ONE_HOT = f"""{_WITH_INDICATORS}
SELECT line_no, c.name AS company_indicator, c.place AS company_index, p.name AS processor_indicator,
       p.place AS processor_index, (SELECT count(*)::INTEGER FROM indicators) AS indicator_count
FROM cleaned
LEFT JOIN indicators c ON c.name = 'company_name_' || company_name
LEFT JOIN indicators p ON p.name = 'processor_' || processor
"""

PHONE_FEATURE_COLUMNS = f"""{_WITH_INDICATORS}
SELECT name AS column_name, 'feature' AS column_role, place + 7 AS feature_no FROM indicators
UNION ALL
VALUES ('mobile_weight', 'feature', 0), ('ram', 'feature', 1), ('front_camera', 'feature', 2),
       ('back_camera', 'feature', 3), ('battery_capacity', 'feature', 4), ('screen_size', 'feature', 5),
       ('launched_year', 'feature', 6), ('launched_price_usa', 'target', NULL), ('line_no', 'key', NULL),
       ('model_name', 'text', NULL),
       {_render_per_column("('launched_price_$c', 'other_price', NULL)", ["pakistan", "india", "china", "dubai"])}
"""
