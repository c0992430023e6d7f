"""DuckDB SQL reference implementations of the drone queries."""

DRONE_DASHBOARD_JOB = """
WITH reports AS (
    SELECT DISTINCT ON (report_id) * FROM drone_reports WHERE used_on IS NOT NULL AND series_name IS NOT NULL
)
SELECT 'year' AS grain, date_trunc('year', used_on)::DATE AS period_start, series_name,
       strftime(used_on, '%Y') AS period_label, coalesce(sum(drone_count), 0)::BIGINT AS total_count
FROM reports GROUP BY ALL
UNION ALL
SELECT 'quarter', date_trunc('quarter', used_on)::DATE, series_name,
       'Q' || quarter(used_on) || strftime(used_on, ' %Y'), coalesce(sum(drone_count), 0)::BIGINT
FROM reports GROUP BY ALL
"""

DRONE_SERIES_COMPARISON = f"""
SELECT grain, period_label,
       (row_number() OVER (PARTITION BY grain ORDER BY period_start))::INTEGER AS period_no,
       (sum(total_count) FILTER (series_name = 'amber'))::BIGINT AS amber_total,
       (sum(total_count) FILTER (series_name = 'cobalt'))::BIGINT AS cobalt_total
FROM ({DRONE_DASHBOARD_JOB})
WHERE series_name IN ('amber', 'cobalt')
GROUP BY grain, period_start, period_label
"""

DRONE_TOTALS_STREAM = """
SELECT date_trunc('quarter', used_on)::DATE AS period_start, series_name,
       'Q' || quarter(used_on) || strftime(used_on, ' %Y') AS period_label,
       count(*) AS report_count, coalesce(sum(drone_count), 0)::BIGINT AS total_count
FROM (SELECT DISTINCT ON (report_id) * FROM drone_reports)
WHERE used_on IS NOT NULL AND series_name IS NOT NULL
GROUP BY ALL
"""
