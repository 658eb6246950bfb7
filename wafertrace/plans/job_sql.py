"""DuckDB statements of what the jobs in :mod:`wafertrace.plans.jobs` return.

They read views named after the source tables (``fab_runs``, ``run_relabels``,
``run_export_lines``) and use plain global windows and sorts, so they check the
distributed forms (bucketed windows, range-ranked quantiles, slot summaries)
against the direct definitions.  Each constant is named for what it computes.
"""

from __future__ import annotations

# --------------------------------------------------------------- shared parts

# One row per run; copies of a run are equal in every column.
_RUNS = "runs AS (SELECT DISTINCT ON (run_id) * FROM fab_runs)"

# One row per (run, sensor column), nulls kept.
_LONG = """long AS (
    SELECT run_id, run_time, pass_fail, sensor, CAST(substr(sensor, 2) AS INTEGER) AS position, value
    FROM runs UNPIVOT INCLUDE NULLS (value FOR sensor IN (COLUMNS('^s[0-9]+$')))
)"""

_STATS = """stats AS (
    SELECT sensor, position,
           count(*) AS runs,
           count(*) FILTER (WHERE value IS NULL) AS nulls,
           count(*) FILTER (WHERE isnan(value)) AS nans,
           count(*) FILTER (WHERE isinf(value)) AS infinites,
           count(*) FILTER (WHERE isfinite(value)) AS finite,
           count(*) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS present,
           avg(CASE WHEN value IS NULL OR isnan(value) THEN 1.0 ELSE 0.0 END) AS missing_ratio,
           var_samp(CASE WHEN NOT isnan(value) THEN value END) AS variance,
           min(CASE WHEN isfinite(value) THEN value END) AS min,
           max(CASE WHEN isfinite(value) THEN value END) AS max,
           avg(CASE WHEN isfinite(value) THEN value END) AS mean,
           stddev_samp(CASE WHEN isfinite(value) THEN value END) AS stddev
    FROM long GROUP BY sensor, position
)"""

_CHOSEN = """chosen AS (
    SELECT CAST(rank AS INTEGER) AS rank, printf('sensor_%02d', rank) AS sensor_id,
           sensor AS source_column, missing_ratio, variance
    FROM (SELECT *, row_number() OVER (ORDER BY variance DESC, position) AS rank
          FROM stats WHERE missing_ratio < 0.02 AND isfinite(variance) AND variance > 0)
    WHERE rank <= 12
)"""

# Chosen readings in long form: NaN as null, nothing filled.
_READINGS = """readings AS (
    SELECT l.run_id, l.run_time AS timestamp, epoch_us(l.run_time) AS tu, c.sensor_id AS sensor, c.rank,
           c.source_column, CASE WHEN isnan(l.value) THEN NULL ELSE l.value END AS value, l.pass_fail AS label,
           CASE WHEN l.pass_fail = -1 THEN 1 ELSE 0 END AS passed
    FROM long l JOIN chosen c ON l.sensor = c.source_column
)"""

_BASE = f"WITH {_RUNS},\n{_LONG},\n{_STATS},\n{_CHOSEN},\n{_READINGS}"

_BOUNDS = """bounds AS (
    SELECT sensor, q1, q3, q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi
    FROM (SELECT sensor, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
          FROM readings WHERE value IS NOT NULL GROUP BY sensor)
)"""

# Fill rules per (sensor, run): p = last valid row with time <= t, n = first valid row with time > t.
_FILLED = """valid_at AS (
    SELECT sensor, tu, arg_max(value, run_id) AS last_v, arg_min(value, run_id) AS first_v
    FROM readings WHERE value IS NOT NULL GROUP BY sensor, tu
),
first_valid AS (
    SELECT sensor, tu AS g_t, run_id AS g_id, value AS g_v FROM readings WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor ORDER BY tu, run_id) = 1
),
neighbours AS (
    SELECT r.*,
           max(CASE WHEN value IS NOT NULL THEN tu END) OVER (
               PARTITION BY sensor ORDER BY tu RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p_t,
           min(CASE WHEN value IS NOT NULL THEN tu END) OVER (
               PARTITION BY sensor ORDER BY tu RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS n_t,
           last_value(value IGNORE NULLS) OVER (
               PARTITION BY sensor ORDER BY tu, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ffill,
           first_value(value IGNORE NULLS) OVER (
               PARTITION BY sensor ORDER BY tu, run_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS bfill
    FROM readings r
),
filled AS (
    SELECT n.run_id, n.timestamp, n.tu, n.sensor, n.rank, n.passed, n.ffill, n.bfill,
           CASE WHEN n.value IS NOT NULL THEN n.value
                WHEN f.g_t IS NULL OR n.tu < f.g_t OR (n.tu = f.g_t AND n.run_id < f.g_id) THEN NULL
                WHEN n.p_t = n.tu THEN p.last_v
                WHEN n.n_t IS NULL THEN p.last_v
                ELSE p.last_v + (q.first_v - p.last_v) * (n.tu - n.p_t) / (n.n_t - n.p_t) END AS interp,
           CASE WHEN n.value IS NOT NULL THEN n.value
                WHEN f.g_t IS NULL THEN NULL
                WHEN n.tu < f.g_t OR (n.tu = f.g_t AND n.run_id < f.g_id) THEN f.g_v
                WHEN n.p_t = n.tu THEN p.last_v
                WHEN n.n_t IS NULL THEN p.last_v
                ELSE p.last_v + (q.first_v - p.last_v) * (n.tu - n.p_t) / (n.n_t - n.p_t) END AS filled
    FROM neighbours n
    LEFT JOIN first_valid f ON f.sensor = n.sensor
    LEFT JOIN valid_at p ON p.sensor = n.sensor AND p.tu = n.p_t
    LEFT JOIN valid_at q ON q.sensor = n.sensor AND q.tu = n.n_t
)"""

_FEATURES = """features AS (
    SELECT *,
           avg(filled) OVER (PARTITION BY sensor ORDER BY tu, run_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS roll,
           filled - lag(filled) OVER (PARTITION BY sensor ORDER BY tu, run_id) AS rate
    FROM filled
)"""

_SENSOR_IDS = [f"sensor_{i:02d}" for i in range(1, 13)]


def _wide(source: str, value: str) -> str:
    cols = ", ".join(f"max({value}) FILTER (WHERE sensor = '{s}') AS {s}" for s in _SENSOR_IDS)
    return f"SELECT run_id, timestamp, {cols} FROM {source} GROUP BY run_id, timestamp"


# --------------------------------------------------------------- profiling

SENSOR_MISSING_RATIO_SQL = f"WITH {_RUNS},\n{_LONG},\n{_STATS}\nSELECT sensor, position, missing_ratio FROM stats"

SENSOR_VARIANCE_SQL = f"WITH {_RUNS},\n{_LONG},\n{_STATS}\nSELECT sensor, present, variance FROM stats"

SENSOR_PROFILE_SQL = (
    f"WITH {_RUNS},\n{_LONG},\n{_STATS}\n"
    "SELECT sensor, runs, nulls, nans, infinites, finite, min, max, mean, stddev FROM stats"
)

ALL_SENSOR_OUTCOME_CORRELATION_SQL = f"""WITH {_RUNS},\n{_LONG}
SELECT sensor, count(*) AS pairs,
       CASE WHEN count(*) < 2 OR count(*) FILTER (WHERE isinf(value)) > 0 OR min(value) = max(value) OR min(passed) = max(passed)
            THEN NULL ELSE corr(value, passed) END AS correlation
FROM (SELECT sensor, value, CASE WHEN pass_fail = -1 THEN 1.0 ELSE 0.0 END AS passed
      FROM long WHERE value IS NOT NULL AND NOT isnan(value))
GROUP BY sensor
UNION ALL
SELECT sensor, 0, NULL FROM long GROUP BY sensor HAVING count(*) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) = 0"""

SELECT_SENSORS_SQL = f"WITH {_RUNS},\n{_LONG},\n{_STATS},\n{_CHOSEN}\nSELECT rank, sensor_id, source_column, missing_ratio, variance FROM chosen"

PROJECT_READINGS_SQL = f"""{_BASE}
SELECT run_id, timestamp, {", ".join(f"max(value) FILTER (WHERE sensor = '{s}') AS {s}" for s in _SENSOR_IDS)},
       any_value(label) AS label
FROM readings GROUP BY run_id, timestamp"""

ENCODE_OUTCOME_SQL = f"WITH {_RUNS}\nSELECT run_id, CAST(CASE WHEN pass_fail = -1 THEN 1 ELSE 0 END AS INTEGER) AS passed FROM runs"

OUTCOME_COUNTS_SQL = f"""WITH {_RUNS}
SELECT count(*) AS runs, count(*) FILTER (WHERE pass_fail IS DISTINCT FROM -1) AS failures, count(*) FILTER (WHERE pass_fail = -1) AS passes FROM runs"""

# --------------------------------------------------------------- quality

DUPLICATE_TIMESTAMPS_SQL = f"""WITH {_RUNS}
SELECT count(*) - count(DISTINCT run_time) AS duplicate_timestamps, count(DISTINCT run_time) AS distinct_times FROM runs"""

NULL_COUNTS_SQL = f"""{_BASE}
SELECT sensor, source_column, count(*) FILTER (WHERE value IS NULL) AS null_count FROM readings GROUP BY sensor, source_column"""

IQR_BOUNDS_SQL = f"{_BASE},\n{_BOUNDS}\nSELECT sensor, q1, q3, lo, hi FROM bounds"

OUTLIER_COUNTS_SQL = f"""{_BASE},\n{_BOUNDS}
SELECT r.sensor, count(*) FILTER (WHERE r.value < b.lo OR r.value > b.hi) AS outlier_count
FROM readings r JOIN bounds b USING (sensor) GROUP BY r.sensor"""

OUTLIER_RUNS_SQL = f"""{_BASE},\n{_BOUNDS}
SELECT r.run_id, r.timestamp, r.sensor, r.value, b.lo, b.hi, CAST(r.passed AS INTEGER) AS passed
FROM readings r JOIN bounds b USING (sensor) WHERE r.value < b.lo OR r.value > b.hi"""

OUTLIER_FAILURE_LIFT_SQL = f"""{_BASE},\n{_BOUNDS},
flags AS (
    SELECT r.sensor, coalesce(r.value < b.lo OR r.value > b.hi, false) AS o, r.passed = 0 AS failed
    FROM readings r JOIN bounds b USING (sensor)
)
SELECT sensor,
       count(*) FILTER (WHERE o) AS outlier_runs, count(*) FILTER (WHERE o AND failed) AS outlier_failures,
       count(*) FILTER (WHERE NOT o) AS other_runs, count(*) FILTER (WHERE NOT o AND failed) AS other_failures,
       CASE WHEN count(*) FILTER (WHERE o) > 0 THEN 100.0 * count(*) FILTER (WHERE o AND failed) / count(*) FILTER (WHERE o) END AS outlier_failure_pct,
       CASE WHEN count(*) FILTER (WHERE NOT o) > 0 THEN 100.0 * count(*) FILTER (WHERE NOT o AND failed) / count(*) FILTER (WHERE NOT o) END AS other_failure_pct
FROM flags GROUP BY sensor"""

_GAPS = """gaps AS (
    SELECT epoch_us(t) - epoch_us(lag(t) OVER (ORDER BY t)) AS gap_us,
           lag(t) OVER (ORDER BY t) AS gap_start, t AS gap_end
    FROM (SELECT DISTINCT run_time AS t FROM fab_runs)
)"""

FRESHNESS_GAPS_SQL = f"""WITH {_GAPS}
SELECT count(*) FILTER (WHERE gap_us > 21600000000) AS gap_count, max(gap_us) FILTER (WHERE gap_us > 21600000000) AS longest_gap_us FROM gaps"""

_FINDINGS = f"""{_BASE},\n{_BOUNDS},\n{_GAPS},
findings AS (
    SELECT 'duplicate_timestamps' AS "check", (SELECT count(*) - count(DISTINCT run_time) FROM runs) AS count
    UNION ALL SELECT 'null_' || sensor, count(*) FILTER (WHERE value IS NULL) FROM readings GROUP BY sensor
    UNION ALL SELECT 'outlier_' || r.sensor, count(*) FILTER (WHERE r.value < b.lo OR r.value > b.hi)
              FROM readings r JOIN bounds b USING (sensor) GROUP BY r.sensor
    UNION ALL SELECT 'freshness_gaps', count(*) FILTER (WHERE gap_us > 21600000000) FROM gaps
)"""

QUALITY_BY_CATEGORY_SQL = f"""{_FINDINGS}
SELECT regexp_extract("check", '^[a-z]+') AS category, sum(count) AS count
FROM findings WHERE count > 0 GROUP BY 1"""

MONTHLY_QUALITY_COUNTS_SQL = f"""{_BASE},\n{_BOUNDS},
per_run AS (
    SELECT r.run_id, any_value(r.timestamp) AS timestamp,
           count(*) FILTER (WHERE r.value IS NULL) AS nulls, count(*) FILTER (WHERE r.value < b.lo OR r.value > b.hi) AS outliers
    FROM readings r JOIN bounds b USING (sensor) GROUP BY r.run_id
)
SELECT strftime(timestamp, '%Y-%m') AS month, count(*) AS runs,
       count(*) - count(DISTINCT timestamp) AS duplicate_timestamps,
       sum(nulls) AS null_readings, sum(outliers) AS outlier_readings
FROM per_run GROUP BY 1"""

HOT_TIMESTAMPS_SQL = f"""WITH {_RUNS},
per_time AS (SELECT run_time, count(*) AS runs FROM runs GROUP BY run_time)
SELECT run_time, runs, runs / (SELECT count(*) FROM runs) AS share,
       CAST(row_number() OVER (ORDER BY runs DESC, run_time) AS INTEGER) AS rank
FROM per_time ORDER BY runs DESC, run_time LIMIT 10"""

REPEATED_RUN_DELIVERIES_SQL = """SELECT run_id, any_value(run_time) AS run_time, count(*) AS copies
FROM fab_runs GROUP BY run_id HAVING count(*) > 1"""

# --------------------------------------------------------------- time order

CHRONOLOGICAL_ORDER_SQL = f"""WITH {_RUNS}
SELECT run_id, run_time AS timestamp, row_number() OVER (ORDER BY run_time, run_id) - 1 AS position FROM runs"""

INTERPOLATE_TIME_SQL = f"{_BASE},\n{_FILLED}\n{_wide('filled', 'interp')}"

FORWARD_FILL_SQL = f"{_BASE},\n{_FILLED}\n{_wide('filled', 'ffill')}"

BACKWARD_FILL_SQL = f"{_BASE},\n{_FILLED}\n{_wide('filled', 'bfill')}"

FILL_MISSING_READINGS_SQL = f"""{_BASE},\n{_FILLED}
SELECT run_id, timestamp, {", ".join(f"max(filled) FILTER (WHERE sensor = '{s}') AS {s}" for s in _SENSOR_IDS)},
       CAST(any_value(passed) AS INTEGER) AS passed
FROM filled GROUP BY run_id, timestamp"""

ROLLING_MEAN_SQL = f"""{_BASE},\n{_FILLED},\n{_FEATURES}
SELECT run_id, timestamp, {", ".join(f"max(roll) FILTER (WHERE sensor = '{s}') AS {s}_roll_mean_10" for s in _SENSOR_IDS[:4])}
FROM features GROUP BY run_id, timestamp"""

RATE_OF_CHANGE_SQL = f"""{_BASE},\n{_FILLED},\n{_FEATURES}
SELECT run_id, timestamp, {", ".join(f"max(rate) FILTER (WHERE sensor = '{s}') AS {s}_rate_of_change" for s in _SENSOR_IDS[:4])}
FROM features GROUP BY run_id, timestamp"""

_FACT = f"""{_BASE},\n{_FILLED},\n{_FEATURES},
fact AS (
    SELECT run_id, timestamp,
           {", ".join(f"max(filled) FILTER (WHERE sensor = '{s}') AS {s}" for s in _SENSOR_IDS)},
           CAST(any_value(passed) AS INTEGER) AS passed,
           {", ".join(f"max(roll) FILTER (WHERE sensor = '{s}') AS {s}_roll_mean_10, max(rate) FILTER (WHERE sensor = '{s}') AS {s}_rate_of_change" for s in _SENSOR_IDS[:4])}
    FROM features GROUP BY run_id, timestamp
)"""

ETL_RUN_SQL = f"{_FACT}\nSELECT * FROM fact"

TIME_RANGE_SCAN_SQL = f"""{_FACT}
SELECT * FROM fact WHERE timestamp >= TIMESTAMP '2025-05-01 00:00:00' AND timestamp < TIMESTAMP '2025-07-01 00:00:00'"""

# --------------------------------------------------------------- reports over the fact rows

RUN_OVER_RUN_CHANGE_SQL = f"""{_FACT}
SELECT run_id, timestamp, passed, sensor_01, lag(sensor_01) OVER w AS prev_sensor_01,
       sensor_01 - lag(sensor_01) OVER w AS sensor_01_delta
FROM (SELECT * FROM fact ORDER BY timestamp, run_id LIMIT 20)
WINDOW w AS (ORDER BY timestamp, run_id)"""

ROLLING_AVERAGE_HEAD_SQL = f"""{_FACT}
SELECT run_id, timestamp, sensor_01,
       avg(sensor_01) OVER (ORDER BY timestamp, run_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS sensor_01_rolling_10_sql
FROM (SELECT * FROM fact ORDER BY timestamp, run_id LIMIT 20)"""

RANK_FAILED_RUNS_SQL = f"""{_FACT}
SELECT run_id, timestamp, sensor_01, sensor_02, sensor_03,
       rank() OVER (ORDER BY sensor_01 DESC) AS sensor_01_rank_among_failures
FROM (SELECT * FROM fact WHERE passed = 0 ORDER BY sensor_01 DESC, timestamp, run_id LIMIT 15)"""

RANK_FAILED_RUNS_PER_SENSOR_SQL = f"""{_BASE},\n{_FILLED}
SELECT sensor, run_id, timestamp, value, rank FROM (
    SELECT sensor, run_id, timestamp, filled AS value,
           rank() OVER (PARTITION BY sensor ORDER BY filled DESC) AS rank
    FROM filled WHERE passed = 0 AND filled IS NOT NULL
) WHERE rank <= 15"""

SENSOR_TREND_BY_OUTCOME_SQL = f"""{_FACT}
SELECT run_id, CASE WHEN passed = 1 THEN 'Passed' ELSE 'Failed' END AS outcome, timestamp, sensor_01 AS value
FROM fact ORDER BY outcome, timestamp, run_id"""

SENSOR_OUTCOME_CORRELATION_SQL = f"""{_BASE},\n{_FILLED},
c AS (
    SELECT sensor, CASE WHEN min(filled) = max(filled) OR min(passed) = max(passed) THEN NULL
                        ELSE corr(filled, passed) END AS correlation
    FROM filled GROUP BY sensor
)
SELECT sensor, correlation,
       coalesce(abs(correlation) = (SELECT max(abs(correlation)) FROM c), false) AS is_strongest
FROM c ORDER BY correlation ASC NULLS LAST, sensor"""

SENSOR_CORRELATION_MATRIX_SQL = f"""{_BASE},\n{_FILLED}
SELECT a.sensor AS sensor_a, b.sensor AS sensor_b,
       CASE WHEN min(a.filled) = max(a.filled) OR min(b.filled) = max(b.filled) THEN NULL ELSE corr(a.filled, b.filled) END AS correlation
FROM filled a JOIN filled b ON a.run_id = b.run_id AND a.sensor < b.sensor
GROUP BY a.sensor, b.sensor"""

SENSOR_MONTHLY_MEANS_BY_OUTCOME_SQL = f"""{_BASE},\n{_FILLED}
SELECT strftime(timestamp, '%Y-%m') AS month, sensor, CASE WHEN passed = 1 THEN 'Passed' ELSE 'Failed' END AS outcome,
       count(*) AS runs, avg(filled) AS mean, stddev_samp(filled) AS stddev
FROM filled GROUP BY ALL"""

FAILURE_RATE_BY_SENSOR_DECILE_SQL = f"""{_BASE},\n{_FILLED},
ranked AS (
    SELECT sensor, filled, passed,
           row_number() OVER (PARTITION BY sensor ORDER BY filled, timestamp, run_id) AS r,
           count(*) OVER (PARTITION BY sensor) AS n
    FROM filled
)
SELECT sensor, CAST(floor(10 * (r - 1) / n) + 1 AS INTEGER) AS decile, count(*) AS runs, count(*) FILTER (WHERE passed = 0) AS failures,
       min(filled) AS min_value, max(filled) AS max_value, 100.0 * count(*) FILTER (WHERE passed = 0) / count(*) AS failure_rate_pct
FROM ranked GROUP BY ALL"""

# --------------------------------------------------------------- reports over distinct runs

_OUTCOMES = f"{_RUNS},\noutcomes AS (SELECT run_id, run_time AS timestamp, CASE WHEN pass_fail = -1 THEN 1 ELSE 0 END AS passed FROM runs)"

MONTHLY_FAILURE_RATE_SQL = f"""WITH {_OUTCOMES}
SELECT month, total_runs, real_failures,
       CAST(floor((real_failures * 20000 + total_runs) / (2 * total_runs)) AS DOUBLE) / 100 AS failure_rate_pct
FROM (SELECT strftime(timestamp, '%Y-%m') AS month, count(*) AS total_runs, count(*) FILTER (WHERE passed = 0) AS real_failures
      FROM outcomes GROUP BY 1) ORDER BY month"""

FAILURE_TIMELINE_SQL = f"""WITH {_OUTCOMES},
monthly AS (SELECT date_trunc('month', timestamp)::DATE AS m, count(*) AS runs, count(*) FILTER (WHERE passed = 1) AS passes FROM outcomes GROUP BY 1),
months AS (SELECT unnest(generate_series((SELECT min(m) FROM monthly), (SELECT max(m) FROM monthly), INTERVAL 1 MONTH))::DATE AS m)
SELECT last_day(months.m) AS month_end, coalesce(runs, 0) AS runs, coalesce(passes, 0) AS passes,
       CASE WHEN runs > 0 THEN 100 * (1 - passes / runs) END AS failure_rate_pct
FROM months LEFT JOIN monthly USING (m) ORDER BY month_end"""

FAILURE_RATE_ROLLUP_SQL = f"""WITH {_OUTCOMES}
SELECT CAST(year(timestamp) AS INTEGER) AS year, CAST(month(timestamp) AS INTEGER) AS month, CAST(day(timestamp) AS INTEGER) AS day,
       count(*) AS runs, count(*) FILTER (WHERE passed = 0) AS failures, 100.0 * count(*) FILTER (WHERE passed = 0) / count(*) AS failure_rate_pct
FROM outcomes GROUP BY ROLLUP (year(timestamp), month(timestamp), day(timestamp))"""

ROLLING_FAILURE_RATE_7D_SQL = f"""WITH {_OUTCOMES},
daily AS (SELECT timestamp::DATE AS day, count(*) AS runs, count(*) FILTER (WHERE passed = 0) AS failures FROM outcomes GROUP BY 1)
SELECT d.day, sum(e.runs) AS runs_7d, sum(e.failures) AS failures_7d, 100.0 * sum(e.failures) / sum(e.runs) AS failure_rate_pct_7d
FROM daily d JOIN daily e ON e.day BETWEEN d.day - 6 AND d.day GROUP BY d.day ORDER BY d.day"""

PRODUCTION_SESSIONS_SQL = f"""WITH {_OUTCOMES},
marked AS (
    SELECT *, CASE WHEN lag(timestamp) OVER (ORDER BY timestamp, run_id) IS NULL
                     OR epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (ORDER BY timestamp, run_id)) > 21600000000
                   THEN 1 ELSE 0 END AS starts
    FROM outcomes
),
numbered AS (SELECT *, sum(starts) OVER (ORDER BY timestamp, run_id ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT CAST(session AS BIGINT) AS session, min(timestamp) AS start_time, max(timestamp) AS end_time,
       count(*) AS runs, count(*) FILTER (WHERE passed = 0) AS failures
FROM numbered GROUP BY session ORDER BY session"""

# --------------------------------------------------------------- relabels

_RELABELS = """rl AS (SELECT DISTINCT run_id, pass_fail, relabeled_at, source, note FROM run_relabels WHERE pass_fail IS NOT NULL),
latest AS (SELECT run_id, max(relabeled_at) AS at, count(*) AS relabel_count FROM rl GROUP BY run_id),
verdict AS (
    SELECT rl.run_id, max(rl.pass_fail) AS verdict FROM rl JOIN latest ON rl.run_id = latest.run_id AND rl.relabeled_at = latest.at
    GROUP BY rl.run_id
)"""

RELABEL_UPSERT_SQL = f"""WITH {_RUNS},\n{_RELABELS}
SELECT r.run_id, CAST(coalesce(v.verdict, r.pass_fail) AS INTEGER) AS pass_fail, l.at AS relabeled_at,
       coalesce(l.relabel_count, 0) AS relabel_count
FROM runs r LEFT JOIN latest l USING (run_id) LEFT JOIN verdict v USING (run_id)"""

RELABEL_CONFLICTS_SQL = f"""WITH {_RELABELS}
SELECT rl.run_id, latest.at AS relabeled_at, count(*) FILTER (WHERE rl.pass_fail = 1) AS fail_votes, count(*) FILTER (WHERE rl.pass_fail = -1) AS pass_votes,
       rl.run_id IN (SELECT run_id FROM fab_runs) AS known
FROM rl JOIN latest ON rl.run_id = latest.run_id AND rl.relabeled_at = latest.at
GROUP BY rl.run_id, latest.at HAVING count(*) FILTER (WHERE rl.pass_fail = 1) > 0 AND count(*) FILTER (WHERE rl.pass_fail = -1) > 0"""

RELABELED_MONTHLY_FAILURE_RATE_SQL = f"""WITH {_RUNS},\n{_RELABELS},
after AS (
    SELECT r.run_time, CASE WHEN coalesce(v.verdict, r.pass_fail) = -1 THEN 1 ELSE 0 END AS passed,
           CASE WHEN r.pass_fail = -1 THEN 1 ELSE 0 END AS passed_before, l.at IS NOT NULL AS relabeled
    FROM runs r LEFT JOIN latest l USING (run_id) LEFT JOIN verdict v USING (run_id)
)
SELECT strftime(run_time, '%Y-%m') AS month, count(*) AS total_runs, count(*) FILTER (WHERE passed = 0) AS real_failures,
       CAST(floor((count(*) FILTER (WHERE passed = 0) * 20000 + count(*)) / (2 * count(*))) AS DOUBLE) / 100 AS failure_rate_pct,
       count(*) FILTER (WHERE relabeled) AS relabeled_runs, count(*) FILTER (WHERE passed <> passed_before) AS changed_runs
FROM after GROUP BY 1 ORDER BY 1"""

# --------------------------------------------------------------- streams (same final results as the batch forms)

STREAM_HOURLY_RUN_COUNTS_SQL = f"""WITH {_OUTCOMES}
SELECT date_trunc('hour', timestamp) AS window_start, count(*) AS runs, count(*) FILTER (WHERE passed = 0) AS failures
FROM outcomes GROUP BY 1"""

STREAM_SENSOR_MISSING_COUNTS_SQL = f"""WITH {_RUNS},\n{_LONG}
SELECT sensor, count(*) AS runs, count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS missing FROM long GROUP BY sensor"""

STREAM_FRESHNESS_GAPS_SQL = f"""WITH {_GAPS}
SELECT gap_start, gap_end, gap_us FROM gaps WHERE gap_us > 21600000000"""

# --------------------------------------------------------------- export lines

_EXPORT_LINES = r"""t AS (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM run_export_lines),
h AS (SELECT file_name, arg_min(text, line_no) AS header FROM t GROUP BY file_name),
j AS (
    SELECT t.*, h.header, string_split(t.text, ',') AS f, string_split(h.header, ',') AS hf
    FROM t JOIN h USING (file_name)
),
c AS (
    SELECT *, trim(f[list_position(hf, 'Time')]) AS time_text,
           CASE WHEN text = header THEN 'header'
                WHEN trim(text) = '' THEN 'blank'
                WHEN len(f) <> len(hf) THEN 'field_count'
                WHEN NOT regexp_matches(trim(f[list_position(hf, 'Time')]), '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$')
                  OR try_strptime(replace(trim(f[list_position(hf, 'Time')]), 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NULL
                  THEN 'bad_time'
                ELSE 'good' END AS status
    FROM j
)"""

EXPORT_BAD_LINES_SQL = f"""WITH {_EXPORT_LINES}
SELECT file_name, line_no, status AS reason, text AS line FROM c WHERE status IN ('field_count', 'bad_time')"""

EXPORT_INCREMENTAL_LOAD_SQL = f"""WITH {_EXPORT_LINES}
SELECT file_name, count(*) FILTER (WHERE status = 'good') AS rows_loaded, count(*) FILTER (WHERE status IN ('field_count', 'bad_time')) AS rows_quarantined
FROM c GROUP BY file_name"""

EXPORT_SENSOR_SHIFT_SQL = f"""WITH {_RUNS},\n{_LONG},\n{_EXPORT_LINES},
cells AS (SELECT unnest(hf) AS field, unnest(f) AS cell FROM c WHERE status = 'good'),
both_sides AS (
    SELECT sensor, value, 1 AS old, 0 AS new FROM long WHERE isfinite(value)
    UNION ALL
    SELECT 's' || field, v, 0, 1
    FROM (SELECT field, TRY_CAST(trim(cell) AS DOUBLE) AS v FROM cells WHERE field NOT IN ('Time', 'Pass/Fail')) WHERE isfinite(v)
),
shares AS (
    SELECT sensor, sum(old) OVER up / nullif(sum(old) OVER every, 0) AS old_share, sum(new) OVER up / nullif(sum(new) OVER every, 0) AS new_share
    FROM both_sides
    WINDOW up AS (PARTITION BY sensor ORDER BY value RANGE UNBOUNDED PRECEDING), every AS (PARTITION BY sensor)
),
distances AS (SELECT sensor, max(abs(old_share - new_share)) AS distance FROM shares GROUP BY sensor),
sizes AS (SELECT sensor, sum(old) AS old, sum(new) AS new FROM both_sides GROUP BY sensor)
SELECT n.sensor, CAST(coalesce(old, 0) AS BIGINT) AS history_readings, CAST(coalesce(new, 0) AS BIGINT) AS export_readings, distance,
       CASE WHEN distance IS NULL THEN false ELSE distance > 1.628 * sqrt(1.0 / old + 1.0 / new) END AS is_shifted
FROM (SELECT DISTINCT sensor FROM long) n LEFT JOIN sizes USING (sensor) LEFT JOIN distances USING (sensor)"""

SUSTAINED_SENSOR_SHIFTS_SQL = f"""{_BASE},\n{_FILLED},
centres AS (SELECT sensor, median(filled) AS centre FROM filled GROUP BY sensor),
sides AS (
    SELECT sensor, run_id, timestamp, tu, passed, sign(filled - centre) AS side, row_number() OVER (PARTITION BY sensor ORDER BY tu, run_id) AS place
    FROM filled JOIN centres USING (sensor)
),
series AS (SELECT *, place - row_number() OVER (PARTITION BY sensor, side ORDER BY place) AS series FROM sides WHERE side <> 0)
SELECT sensor, arg_min(run_id, place) AS first_run_id, CASE WHEN side > 0 THEN 'above' ELSE 'below' END AS side,
       min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS runs, count(*) FILTER (WHERE passed = 0) AS failures
FROM series GROUP BY sensor, side, series HAVING count(*) >= 8"""
