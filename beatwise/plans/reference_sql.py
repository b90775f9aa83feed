"""Reference SQL for the queries whose result plain SQL can state.

Each statement runs in DuckDB over the stored tables registered as views under
their table names (``ekg_records``, ``beat_lines``, ``centre_sets``,
``run_configs``), with the session time zone set to UTC. The tests compare the
Spark jobs with these statements; they are restatements of the rules, not an
execution path.
"""

from __future__ import annotations

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Every record once, its message parsed and classified; valid rows carry the
# signal.
DECODED_MESSAGES = rf"""
WITH recs AS (
    SELECT DISTINCT ON (topic, "partition", "offset")
        topic, "partition", "offset", decode("key") AS "key", "value",
        "timestamp"::TIMESTAMP AS record_time
    FROM ekg_records
),
parsed AS (
    SELECT *,
        CASE WHEN "value" IS NOT NULL AND json_valid(decode("value"))
             THEN decode("value")::JSON END AS m
    FROM recs
),
typed AS (
    SELECT *,
        CASE WHEN json_type(m) = 'OBJECT' AND json_type(m, '$.signal_values') = 'ARRAY'
             THEN json_extract(m, '$.signal_values[*]') END AS els
    FROM parsed
),
classified AS (
    SELECT *,
        CASE
            WHEN "value" IS NULL THEN 'null_value'
            WHEN m IS NULL OR json_type(m) <> 'OBJECT' THEN 'bad_json'
            WHEN els IS NULL THEN 'no_signal'
            WHEN NOT list_bool_and(list_transform(els, lambda e:
                json_type(e) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                OR (json_type(e) = 'VARCHAR'
                    AND regexp_full_match(json_extract_string(e, '$'), '{DECIMAL}'))))
                THEN 'not_a_number'
            WHEN NOT list_bool_and(list_transform(els, lambda e:
                isfinite(TRY_CAST(json_extract_string(e, '$') AS DOUBLE))))
                THEN 'not_finite'
            WHEN len(els) <> 188 THEN 'wrong_length'
        END AS reason,
        CASE WHEN json_type(m, '$.timestamp') = 'VARCHAR'
             THEN try_strptime(json_extract_string(m, '$.timestamp'), '%m/%d/%Y %H:%M:%S')
        END AS msg_time
    FROM typed
),
valid AS (
    SELECT topic, "partition", "offset", "key", msg_time, record_time,
        list_transform(els, lambda e: TRY_CAST(json_extract_string(e, '$') AS DOUBLE)) AS signal
    FROM classified
    WHERE reason IS NULL
)
"""

# The scoring topic's valid signals against 'frozen_a': nearest centre by
# Euclidean distance, ties to the lowest cluster_id, flagged above 2.0.
SCORED_TOPIC = DECODED_MESSAGES + r""",
model AS (
    SELECT cluster_id, center FROM centre_sets
    WHERE model_name = 'frozen_a' AND center IS NOT NULL
),
ranked AS (
    SELECT v.*, m.cluster_id, m.center, list_distance(v.signal, m.center) AS distance,
        row_number() OVER (
            PARTITION BY v.topic, v."partition", v."offset"
            ORDER BY list_distance(v.signal, m.center), m.cluster_id) AS rn
    FROM valid v CROSS JOIN model m
    WHERE v.topic = 'ekg-stream'
),
scored AS (
    SELECT * EXCLUDE (rn), distance > 2.0 AS is_anomaly FROM ranked WHERE rn = 1
)
"""

# The same scoring against 'frozen_b'.
SCORED_TOPIC_FROZEN_B = SCORED_TOPIC.replace("'frozen_a'", "'frozen_b'")

# Every CSV line classified; valid lines carry their values.
PARSED_LINES = rf"""
WITH t AS (
    SELECT line_id, file_name, line_no, line,
        CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1)
             ELSE line END AS text
    FROM beat_lines
),
f AS (
    SELECT *, list_transform(string_split(text, ','), lambda x: trim(x, ' ')) AS fields FROM t
),
classified AS (
    SELECT *, len(fields) AS n_fields,
        CASE
            WHEN trim(text, ' ') = '' THEN 'empty'
            WHEN NOT list_bool_and(list_transform(fields, lambda x:
                regexp_full_match(x, '{DECIMAL}')
                OR regexp_full_match(lower(x), '[+-]?(nan|inf|infinity)')))
                THEN 'not_a_number'
            WHEN NOT list_bool_and(list_transform(fields, lambda x:
                isfinite(TRY_CAST(x AS DOUBLE)))) THEN 'not_finite'
            WHEN len(fields) <> 188 THEN 'wrong_length'
        END AS reason
    FROM f
),
signals AS (
    SELECT line_id AS signal_id, file_name, line_no,
        list_transform(fields, lambda x: TRY_CAST(x AS DOUBLE)) AS signal
    FROM classified WHERE reason IS NULL
)
"""

CSV_SIGNAL_SCAN_SQL = PARSED_LINES + """
SELECT signal_id, file_name, line_no, signal FROM signals
"""

CSV_LINE_QUARANTINE_SQL = PARSED_LINES + """
SELECT line_id, file_name, line_no, reason, n_fields, line
FROM classified WHERE reason IS NOT NULL
"""

CSV_LABEL_SPLIT_SQL = PARSED_LINES + """
SELECT signal_id, file_name, signal[1:187] AS signal,
    CASE WHEN signal[188] = floor(signal[188]) THEN CAST(signal[188] AS INTEGER) END AS label
FROM signals
"""

DETECT_CSV_BATCH_SQL = PARSED_LINES + """,
model AS (
    SELECT cluster_id, center FROM centre_sets
    WHERE model_name = 'frozen_a' AND center IS NOT NULL
),
ranked AS (
    SELECT s.signal_id, s.file_name, s.line_no, m.cluster_id,
        list_distance(s.signal, m.center) AS distance,
        row_number() OVER (PARTITION BY s.signal_id
            ORDER BY list_distance(s.signal, m.center), m.cluster_id) AS rn
    FROM signals s CROSS JOIN model m
    WHERE s.file_name LIKE 'abnormal/%'
)
SELECT signal_id AS line_id, file_name, line_no, cluster_id, distance, distance > 2.0 AS is_anomaly
FROM ranked WHERE rn = 1
"""

DUPLICATE_SIGNALS_SQL = PARSED_LINES + """
SELECT min(signal_id) AS first_signal_id, count(*) AS n_lines,
    count(DISTINCT file_name) AS n_files
FROM signals GROUP BY signal HAVING count(*) >= 2
"""

DISTINCT_SIGNAL_COUNT_SQL = PARSED_LINES + """
SELECT count(*) AS n_signals, count(DISTINCT signal) AS n_distinct,
    count(DISTINCT file_name) AS n_files
FROM signals WHERE file_name LIKE 'normal/%'
"""

SIGNAL_SERIES_SQL = PARSED_LINES + """
SELECT signal_id, CAST(generate_subscripts(signal, 1) - 1 AS INTEGER) AS pos, unnest(signal) AS value
FROM signals
"""

KMEANS_COST_SQL = PARSED_LINES + """,
models AS (
    SELECT model_name, cluster_id, center FROM centre_sets WHERE center IS NOT NULL
),
sizes AS (
    SELECT model_name, count(*) AS n_centres, max(len(center)) AS dim
    FROM models GROUP BY model_name
),
best AS (
    SELECT m.model_name, s.signal_id,
        min(list_sum(list_transform(list_zip(s.signal, m.center), lambda p: (p[1] - p[2]) ^ 2))) AS d2
    FROM signals s CROSS JOIN models m
    WHERE len(m.center) = len(s.signal)
    GROUP BY m.model_name, s.signal_id
)
SELECT z.model_name, CASE WHEN z.dim = 188 THEN sum(b.d2) END AS cost,
    (SELECT count(*) FROM signals) AS n_signals, CAST(z.n_centres AS INTEGER) AS n_centres
FROM sizes z LEFT JOIN best b USING (model_name)
GROUP BY z.model_name, z.dim, z.n_centres
"""

DETECTION_CONFUSION_SQL = PARSED_LINES + """,
model AS (
    SELECT cluster_id, center FROM centre_sets
    WHERE model_name = 'frozen_a' AND center IS NOT NULL
),
best AS (
    SELECT s.signal_id, min(list_distance(s.signal, m.center)) AS distance,
        any_value(CASE WHEN s.signal[188] = floor(s.signal[188])
                       THEN CAST(s.signal[188] AS INTEGER) END) AS label
    FROM signals s CROSS JOIN model m GROUP BY s.signal_id
)
SELECT label, distance > 2.0 AS is_anomaly, count(*) AS n FROM best GROUP BY ALL
"""

LABEL_LEAK_EFFECT_SQL = PARSED_LINES + """,
model AS (
    SELECT cluster_id, center FROM centre_sets
    WHERE model_name = 'frozen_a' AND center IS NOT NULL
),
best AS (
    SELECT s.signal_id,
        any_value(CASE WHEN s.signal[188] = floor(s.signal[188])
                       THEN CAST(s.signal[188] AS INTEGER) END) AS label,
        min(list_distance(s.signal, m.center)) AS d_with,
        min(list_distance(s.signal[1:187], m.center[1:187])) AS d_without
    FROM signals s CROSS JOIN model m GROUP BY s.signal_id
)
SELECT label, count(*) AS n,
    count(*) FILTER (WHERE d_with > 2.0) AS n_anomalies_with,
    count(*) FILTER (WHERE d_without > 2.0) AS n_anomalies_without,
    avg(d_with) AS mean_distance_with, avg(d_without) AS mean_distance_without
FROM best GROUP BY label
"""

# One Lloyd step from centres c{i} to c{i+1}: every training beat goes to its
# nearest centre (ties to the lowest id); a centre becomes the mean of its
# members, position by position, or keeps its value without members.
_LLOYD_STEP = """,
a{i} AS (
    SELECT t.signal_id, t.signal, arg_min(c.cluster_id, (list_distance(t.signal, c.center), c.cluster_id)) AS cluster_id
    FROM train t CROSS JOIN c{i} c GROUP BY t.signal_id, t.signal
),
m{i} AS (
    SELECT cluster_id, p, avg(v) AS v FROM (
        SELECT cluster_id, generate_subscripts(signal, 1) AS p, unnest(signal) AS v FROM a{i}
    ) GROUP BY cluster_id, p
),
c{j} AS (
    SELECT c.cluster_id,
        coalesce((SELECT list(v ORDER BY p) FROM m{i} WHERE m{i}.cluster_id = c.cluster_id), c.center) AS center
    FROM c{i} c
)"""

KMEANS_FIT_FROM_CENTRES_SQL = (
    PARSED_LINES
    + """,
train AS (SELECT signal_id, signal FROM signals WHERE file_name LIKE 'normal/%'),
c0 AS (
    SELECT cluster_id, center FROM centre_sets
    WHERE model_name = 'frozen_a' AND center IS NOT NULL
)"""
    + "".join(_LLOYD_STEP.format(i=i, j=i + 1) for i in range(3))
    + """,
final AS (
    SELECT t.signal_id, min(list_distance(t.signal, c.center)) AS d
    FROM train t CROSS JOIN c3 c GROUP BY t.signal_id
)
SELECT c.cluster_id, c.center,
    (SELECT count(*) FROM a2 WHERE a2.cluster_id = c.cluster_id) AS size,
    (SELECT sum(d * d) FROM final) AS cost
FROM c3 c
"""
)

# The same step for several start models at once, keyed by k.
_LLOYD_STEP_BY_K = """,
a{i} AS (
    SELECT c.k, t.signal_id, t.signal,
        arg_min(c.cluster_id, (list_distance(t.signal, c.center), c.cluster_id)) AS cluster_id
    FROM train t CROSS JOIN c{i} c GROUP BY c.k, t.signal_id, t.signal
),
m{i} AS (
    SELECT k, cluster_id, p, avg(v) AS v FROM (
        SELECT k, cluster_id, generate_subscripts(signal, 1) AS p, unnest(signal) AS v FROM a{i}
    ) GROUP BY k, cluster_id, p
),
c{j} AS (
    SELECT c.k, c.cluster_id,
        coalesce((SELECT list(v ORDER BY p) FROM m{i}
                  WHERE m{i}.k = c.k AND m{i}.cluster_id = c.cluster_id), c.center) AS center
    FROM c{i} c
)"""

# k from 5 to 9, each started at the first k training beats by id.
K_SWEEP_FIXED_INIT_SQL = (
    PARSED_LINES
    + """,
train AS (SELECT signal_id, signal FROM signals WHERE file_name LIKE 'normal/%'),
firsts AS (
    SELECT signal, CAST(row_number() OVER (ORDER BY signal_id) - 1 AS INTEGER) AS cluster_id
    FROM train QUALIFY cluster_id < 9
),
c0 AS (
    SELECT k, cluster_id, signal AS center
    FROM range(5, 10) r(k) JOIN firsts ON firsts.cluster_id < r.k
)"""
    + "".join(_LLOYD_STEP_BY_K.format(i=i, j=i + 1) for i in range(3))
    + """,
costs AS (
    SELECT k, sum(d * d) AS cost FROM (
        SELECT c.k, t.signal_id, min(list_distance(t.signal, c.center)) AS d
        FROM train t CROSS JOIN c3 c GROUP BY c.k, t.signal_id
    ) GROUP BY k
)
SELECT CAST(k AS INTEGER) AS k, cost,
    CASE WHEN lag(cost) OVER (ORDER BY k) IS NULL THEN 0.0
         WHEN lag(cost) OVER (ORDER BY k) = 0 THEN NULL
         ELSE cost / lag(cost) OVER (ORDER BY k) END AS cost_ratio
FROM costs
"""
)

# One batch (every valid normal-topic beat) folded into 'warm_start' with
# decay 1, then the split of the heaviest centre if the lightest weight fell
# below 1e-8 of it.
ONLINE_KMEANS_UPDATE_SQL = DECODED_MESSAGES + """,
model AS (
    SELECT cluster_id, center, weight FROM centre_sets
    WHERE model_name = 'warm_start' AND center IS NOT NULL
),
assigned AS (
    SELECT v.topic, v."partition", v."offset", v.signal,
        arg_min(m.cluster_id, (list_distance(v.signal, m.center), m.cluster_id)) AS cluster_id
    FROM valid v CROSS JOIN model m
    WHERE v.topic = 'normal-ekg-stream'
    GROUP BY v.topic, v."partition", v."offset", v.signal
),
counts AS (SELECT cluster_id, count(*) AS m FROM assigned GROUP BY cluster_id),
position_sums AS (
    SELECT cluster_id, p, sum(v) AS s FROM (
        SELECT cluster_id, generate_subscripts(signal, 1) AS p, unnest(signal) AS v FROM assigned
    ) GROUP BY cluster_id, p
),
sums AS (
    SELECT c.cluster_id, c.m,
        (SELECT list(ps.s ORDER BY ps.p) FROM position_sums ps WHERE ps.cluster_id = c.cluster_id) AS total
    FROM counts c
),
updated AS (
    SELECT o.cluster_id, 1.0 * o.weight + coalesce(s.m, 0) AS w,
        CASE WHEN s.m > 0
             THEN list_transform(list_zip(o.center, s.total),
                  lambda q: (1.0 * o.weight * q[1] + q[2]) / (1.0 * o.weight + s.m))
             ELSE o.center END AS c
    FROM model o LEFT JOIN sums s USING (cluster_id)
),
ends AS (
    SELECT arg_max(cluster_id, (w, -cluster_id)) AS heavy, arg_min(cluster_id, (w, cluster_id)) AS light,
        max(w) AS w_max, min(w) AS w_min
    FROM updated
),
heavy AS (SELECT u.c AS hc FROM updated u, ends e WHERE u.cluster_id = e.heavy)
SELECT u.cluster_id,
    CASE WHEN e.w_min < 1e-8 * e.w_max AND u.cluster_id = e.heavy
              THEN list_transform(h.hc, lambda x: x + 1e-14 * greatest(abs(x), 1.0))
         WHEN e.w_min < 1e-8 * e.w_max AND u.cluster_id = e.light
              THEN list_transform(h.hc, lambda x: x - 1e-14 * greatest(abs(x), 1.0))
         ELSE u.c END AS center,
    CASE WHEN e.w_min < 1e-8 * e.w_max AND u.cluster_id IN (e.heavy, e.light)
              THEN (e.w_max + e.w_min) / 2 ELSE u.w END AS weight
FROM updated u, ends e, heavy h
"""

MESSAGE_DECODE_SQL = DECODED_MESSAGES + """
SELECT topic, "partition", "offset", "key", msg_time, record_time, signal FROM valid
"""

MESSAGE_QUARANTINE_SQL = DECODED_MESSAGES + """
SELECT topic, "partition", "offset", reason,
    CAST(CASE WHEN els IS NOT NULL THEN len(els) END AS INTEGER) AS n_values, "value"
FROM classified WHERE reason IS NOT NULL
"""

RECORD_DEDUPE_SQL = """
SELECT topic, "partition", "offset", any_value("key") AS "key", any_value("value") AS "value",
    any_value("timestamp")::TIMESTAMP AS "timestamp", count(*) AS n_copies
FROM ekg_records GROUP BY topic, "partition", "offset"
"""

RECORDS_PER_KEY_SQL = """
WITH recs AS (
    SELECT DISTINCT topic, "partition", "offset", decode("key") AS "key",
        "timestamp"::TIMESTAMP AS t
    FROM ekg_records
)
SELECT topic, "key", count(*) AS n_records, min(t) AS first_time, max(t) AS last_time,
    count(DISTINCT "partition") AS n_partitions
FROM recs GROUP BY topic, "key"
"""

LATE_RECORDS_SQL = DECODED_MESSAGES + """
SELECT topic, "partition", "offset", "key", msg_time, record_time,
    (epoch_us(record_time) - epoch_us(msg_time)) / 1e6 AS lag_seconds
FROM valid
WHERE msg_time IS NOT NULL AND (epoch_us(record_time) - epoch_us(msg_time)) / 1e6 > 300
"""

NEAREST_CENTER_SQL = SCORED_TOPIC + """
SELECT topic, "partition", "offset", cluster_id FROM scored
"""

ANOMALY_SCORE_SQL = SCORED_TOPIC + """
SELECT topic, "partition", "offset", cluster_id, distance FROM scored
"""

ANOMALY_FLAG_SQL = SCORED_TOPIC + """
SELECT topic, "partition", "offset", cluster_id, distance, is_anomaly FROM scored
"""

ANOMALY_REPORT_SQL = SCORED_TOPIC + """
SELECT topic, "partition", "offset",
    'Euclidean distance between closest cluster center and signal: ' || printf('%.6f', distance)
    || chr(10) || CASE WHEN is_anomaly THEN 'ANOMALY DETECTED!' ELSE 'Heartbeat is in normal range ' END
    || chr(10) || 'Signal saved to: verdicts/' || CASE WHEN is_anomaly THEN 'anomalies' ELSE 'normal' END
    || '/' || topic || '-' || "partition" || '-' || "offset" AS report
FROM scored
"""

CENTER_LOOKUP_SQL = SCORED_TOPIC + """
SELECT topic, "partition", "offset", cluster_id, signal, center FROM scored
"""

RESIDUAL_SQL = SCORED_TOPIC + """
SELECT topic, "partition", "offset", cluster_id,
    list_transform(list_zip(center, signal), lambda p: p[1] - p[2]) AS residual
FROM scored
"""

MEAN_RESIDUAL_SQL = SCORED_TOPIC + """
SELECT topic, "partition", "offset", cluster_id,
    list_avg(list_transform(list_zip(center, signal), lambda p: p[1] - p[2])) AS mean_residual
FROM scored
"""

SIGNAL_OVERLAY_SQL = SCORED_TOPIC + """
SELECT topic, "partition", "offset", CAST(i - 1 AS INTEGER) AS pos, signal[i] AS value,
    center[i] AS center_value, distance, is_anomaly
FROM scored, range(1, 189) r(i)
"""

# One minus the Pearson correlation of each signal with its centre, over
# positions; NULL when either is constant.
CORRELATION_SCORE_SQL = SCORED_TOPIC + """,
pairs AS (
    SELECT topic, "partition", "offset", cluster_id, signal[i] AS s, center[i] AS c
    FROM scored, range(1, 189) r(i)
),
moments AS (
    SELECT topic, "partition", "offset", cluster_id,
        covar_pop(s, c) AS cov, var_pop(s) AS vs, var_pop(c) AS vc
    FROM pairs GROUP BY ALL
)
SELECT topic, "partition", "offset", cluster_id,
    CASE WHEN vs > 0 AND vc > 0
         THEN 1 - greatest(least(cov / sqrt(vs * vc), 1.0), -1.0) END AS corr_distance
FROM moments
"""

CLUSTER_STATS_SQL = SCORED_TOPIC + """
SELECT m.cluster_id, count(s.cluster_id) AS n_signals,
    count(*) FILTER (WHERE s.is_anomaly) AS n_anomalies,
    avg(s.distance) AS mean_distance, max(s.distance) AS max_distance,
    coalesce(sum(s.distance * s.distance), 0.0) AS cost
FROM model m LEFT JOIN scored s ON s.cluster_id = m.cluster_id
GROUP BY m.cluster_id
"""

TOP_ANOMALIES_SQL = SCORED_TOPIC + """
SELECT CAST(row_number() OVER (ORDER BY distance DESC, topic, "partition", "offset") AS INTEGER) AS rank,
    topic, "partition", "offset", "key", cluster_id, distance
FROM scored
ORDER BY distance DESC, topic, "partition", "offset"
LIMIT 100
"""

THRESHOLD_SWEEP_SQL = SCORED_TOPIC + """,
thresholds AS (SELECT 0.25 * i AS threshold FROM range(1, 13) r(i))
SELECT t.threshold, (SELECT count(*) FROM scored) AS n_scored,
    count(s.distance) AS n_anomalies,
    count(s.distance) / (SELECT count(*) FROM scored) AS share
FROM thresholds t LEFT JOIN scored s ON s.distance > t.threshold
GROUP BY t.threshold
"""

DISTANCE_HISTOGRAM_SQL = SCORED_TOPIC + """
SELECT floor(distance * 10) / 10 AS bin_start, is_anomaly, count(*) AS n
FROM scored GROUP BY ALL
"""

ANOMALY_RATE_PER_KEY_SQL = SCORED_TOPIC + """
SELECT "key", count(*) AS n_scored, count(*) FILTER (WHERE is_anomaly) AS n_anomalies,
    (count(*) FILTER (WHERE is_anomaly)) / count(*) AS rate
FROM scored GROUP BY "key"
"""

FIRST_ANOMALY_PER_KEY_SQL = SCORED_TOPIC + """
SELECT "key",
    arg_min("partition", (record_time, "partition", "offset")) AS "partition",
    arg_min("offset", (record_time, "partition", "offset")) AS "offset",
    min(record_time) AS record_time,
    arg_min(distance, (record_time, "partition", "offset")) AS distance
FROM scored WHERE is_anomaly AND "key" IS NOT NULL GROUP BY "key"
"""

CENTER_PROFILES_SQL = """
WITH kept AS (SELECT * FROM centre_sets WHERE center IS NOT NULL),
counts AS (
    SELECT model_name, CAST(count(*) AS INTEGER) AS n_clusters FROM kept GROUP BY model_name
)
SELECT k.model_name, c.n_clusters, k.cluster_id,
    CAST(generate_subscripts(k.center, 1) - 1 AS INTEGER) AS pos, unnest(k.center) AS value
FROM kept k JOIN counts c USING (model_name)
"""

MODEL_DRIFT_SQL = """
WITH a AS (SELECT cluster_id, center FROM centre_sets WHERE model_name = 'frozen_a' AND center IS NOT NULL),
b AS (SELECT cluster_id, center FROM centre_sets WHERE model_name = 'frozen_b' AND center IS NOT NULL),
ranked AS (
    SELECT b.cluster_id AS from_cluster_id, a.cluster_id AS to_cluster_id,
        sqrt(list_sum(list_transform(list_zip(b.center, a.center), lambda p: (p[1] - p[2]) ^ 2))) AS distance,
        row_number() OVER (PARTITION BY b.cluster_id
            ORDER BY sqrt(list_sum(list_transform(list_zip(b.center, a.center), lambda p: (p[1] - p[2]) ^ 2))), a.cluster_id) AS rn
    FROM b CROSS JOIN a
)
SELECT from_cluster_id, to_cluster_id, distance,
    count(*) OVER (PARTITION BY to_cluster_id) AS to_matches
FROM ranked WHERE rn = 1
"""

# Settings: whole numbers for counts and durations, finite decimals for the
# boundary and threshold, defaults for NULLs, the first error by precedence.
RUN_CONFIG_CHECK_SQL = rf"""
WITH p AS (
    SELECT run_id, clustering_mode AS mode, normal_path,
        min_num_of_clusters AS a, max_num_of_clusters AS b, boundary_ratio AS r,
        threshold AS t, batch_duration AS bd, training_duration AS td
    FROM run_configs
),
v AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(a, ' '), '{DECIMAL}')
             AND CAST(trim(a, ' ') AS DOUBLE) = floor(CAST(trim(a, ' ') AS DOUBLE))
             THEN CAST(CAST(trim(a, ' ') AS DOUBLE) AS INTEGER) END AS a_v,
        CASE WHEN regexp_full_match(trim(b, ' '), '{DECIMAL}')
             AND CAST(trim(b, ' ') AS DOUBLE) = floor(CAST(trim(b, ' ') AS DOUBLE))
             THEN CAST(CAST(trim(b, ' ') AS DOUBLE) AS INTEGER) END AS b_v,
        CASE WHEN regexp_full_match(trim(bd, ' '), '{DECIMAL}')
             AND CAST(trim(bd, ' ') AS DOUBLE) = floor(CAST(trim(bd, ' ') AS DOUBLE))
             THEN CAST(CAST(trim(bd, ' ') AS DOUBLE) AS INTEGER) END AS bd_v,
        CASE WHEN regexp_full_match(trim(td, ' '), '{DECIMAL}')
             AND CAST(trim(td, ' ') AS DOUBLE) = floor(CAST(trim(td, ' ') AS DOUBLE))
             THEN CAST(CAST(trim(td, ' ') AS DOUBLE) AS INTEGER) END AS td_v,
        CASE WHEN regexp_full_match(trim(r, ' '), '{DECIMAL}')
             AND isfinite(CAST(trim(r, ' ') AS DOUBLE)) THEN CAST(trim(r, ' ') AS DOUBLE) END AS r_v,
        CASE WHEN regexp_full_match(trim(t, ' '), '{DECIMAL}')
             AND isfinite(CAST(trim(t, ' ') AS DOUBLE)) THEN CAST(trim(t, ' ') AS DOUBLE) END AS t_v
    FROM p
),
typed AS (
    SELECT run_id, mode, normal_path,
        CASE WHEN a IS NULL THEN 5 ELSE a_v END AS min_k,
        CASE WHEN b IS NULL THEN 20 ELSE b_v END AS max_k,
        CASE WHEN r IS NULL THEN 0.8 ELSE r_v END AS boundary_ratio,
        CASE WHEN t IS NULL THEN 2.0 ELSE t_v END AS threshold,
        CASE WHEN bd IS NULL THEN 1 ELSE bd_v END AS batch_duration,
        CASE WHEN td IS NULL THEN 20 ELSE td_v END AS training_duration,
        (a IS NOT NULL AND a_v IS NULL) OR (b IS NOT NULL AND b_v IS NULL)
            OR (bd IS NOT NULL AND bd_v IS NULL) OR (td IS NOT NULL AND td_v IS NULL)
            OR (r IS NOT NULL AND r_v IS NULL) OR (t IS NOT NULL AND t_v IS NULL) AS bad
    FROM v
),
checked AS (
    SELECT *,
        CASE
            WHEN mode IS NULL OR mode NOT IN ('basic', 'streaming') THEN 'unknown_mode'
            WHEN bad THEN 'bad_number'
            WHEN batch_duration < 1 OR training_duration < 1 THEN 'bad_duration'
            WHEN mode = 'basic' AND normal_path IS NULL THEN 'no_training_path'
        END AS error
    FROM typed
)
SELECT run_id, mode, CAST(min_k AS INTEGER) AS min_k, CAST(max_k AS INTEGER) AS max_k,
    CAST(boundary_ratio AS DOUBLE) AS boundary_ratio, CAST(threshold AS DOUBLE) AS threshold,
    CAST(batch_duration AS INTEGER) AS batch_duration,
    CAST(training_duration AS INTEGER) AS training_duration,
    error IS NULL AS is_valid, error
FROM checked
"""


STREAM_SOURCE_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset")
    topic, "partition", "offset", decode("key") AS "key", "value", "timestamp"::TIMESTAMP AS "timestamp"
FROM ekg_records WHERE topic = 'ekg-stream'
"""

DETECT_STREAM_SQL = SCORED_TOPIC + """
SELECT topic, "partition", "offset", msg_time, cluster_id, distance, is_anomaly,
    CASE WHEN is_anomaly THEN 'anomalies' ELSE 'normal' END AS verdict
FROM scored
"""

STREAM_DETECT_SQL = SCORED_TOPIC_FROZEN_B + """
SELECT topic, "partition", "offset", "key", record_time, cluster_id, distance, is_anomaly
FROM scored
"""

VERDICT_SINK_SQL = SCORED_TOPIC + """
SELECT topic, "partition", "offset", CASE WHEN is_anomaly THEN 'anomalies' ELSE 'normal' END AS verdict,
    cluster_id, distance, is_anomaly, signal, center
FROM scored
"""

STREAM_VERDICT_COUNTS_SQL = SCORED_TOPIC + """
SELECT outcome, count(*) AS n FROM (
    SELECT CASE WHEN is_anomaly THEN 'anomalies' ELSE 'normal' END AS outcome FROM scored
    UNION ALL
    SELECT 'rejected' FROM classified WHERE topic = 'ekg-stream' AND reason IS NOT NULL
) GROUP BY outcome
"""

ANOMALIES_PER_MINUTE_SQL = SCORED_TOPIC + """
SELECT date_trunc('minute', msg_time) AS window_start, count(*) AS n_scored,
    count(*) FILTER (WHERE is_anomaly) AS n_anomalies
FROM scored WHERE msg_time IS NOT NULL GROUP BY ALL
"""

SIGNAL_LENGTHS_SQL = DECODED_MESSAGES + """
SELECT topic, CAST(len(els) AS INTEGER) AS n_values, count(*) AS n FROM classified GROUP BY ALL
"""

# Lenient parse: numbers (quoted or not) read, null elements kept, NaN and
# Infinity tokens read as such; NULL when any element is other text.
STRUCTURED_STREAM_CONSOLE_SQL = DECODED_MESSAGES + rf"""
SELECT topic, "partition", "offset",
    CASE WHEN json_type(m, '$.timestamp') = 'VARCHAR' THEN json_extract_string(m, '$.timestamp') END
        AS "timestamp",
    CASE WHEN list_bool_and(list_transform(els, lambda e:
            json_type(e) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')
            OR (json_type(e) = 'VARCHAR'
                AND regexp_full_match(json_extract_string(e, '$'), '{DECIMAL}'))))
         THEN list_transform(els, lambda e: TRY_CAST(json_extract_string(e, '$') AS DOUBLE))
    END AS signal_values,
    CAST(len(els) AS INTEGER) AS n_values
FROM classified WHERE topic = 'ekg-stream'
"""


def reference_sql() -> dict[str, str]:
    """Reference SQL keyed by query name."""
    return {
        "csv_signal_scan": CSV_SIGNAL_SCAN_SQL,
        "csv_line_quarantine": CSV_LINE_QUARANTINE_SQL,
        "csv_label_split": CSV_LABEL_SPLIT_SQL,
        "detect_csv_batch": DETECT_CSV_BATCH_SQL,
        "duplicate_signals": DUPLICATE_SIGNALS_SQL,
        "distinct_signal_count": DISTINCT_SIGNAL_COUNT_SQL,
        "signal_series": SIGNAL_SERIES_SQL,
        "kmeans_cost": KMEANS_COST_SQL,
        "detection_confusion": DETECTION_CONFUSION_SQL,
        "label_leak_effect": LABEL_LEAK_EFFECT_SQL,
        "kmeans_fit_from_centres": KMEANS_FIT_FROM_CENTRES_SQL,
        "k_sweep_fixed_init": K_SWEEP_FIXED_INIT_SQL,
        "online_kmeans_update": ONLINE_KMEANS_UPDATE_SQL,
        "message_decode": MESSAGE_DECODE_SQL,
        "message_quarantine": MESSAGE_QUARANTINE_SQL,
        "record_dedupe": RECORD_DEDUPE_SQL,
        "records_per_key": RECORDS_PER_KEY_SQL,
        "late_records": LATE_RECORDS_SQL,
        "nearest_center": NEAREST_CENTER_SQL,
        "anomaly_score": ANOMALY_SCORE_SQL,
        "anomaly_flag": ANOMALY_FLAG_SQL,
        "anomaly_report": ANOMALY_REPORT_SQL,
        "center_lookup": CENTER_LOOKUP_SQL,
        "residual": RESIDUAL_SQL,
        "mean_residual": MEAN_RESIDUAL_SQL,
        "cluster_stats": CLUSTER_STATS_SQL,
        "signal_overlay": SIGNAL_OVERLAY_SQL,
        "correlation_score": CORRELATION_SCORE_SQL,
        "top_anomalies": TOP_ANOMALIES_SQL,
        "threshold_sweep": THRESHOLD_SWEEP_SQL,
        "distance_histogram": DISTANCE_HISTOGRAM_SQL,
        "anomaly_rate_per_key": ANOMALY_RATE_PER_KEY_SQL,
        "first_anomaly_per_key": FIRST_ANOMALY_PER_KEY_SQL,
        "center_profiles": CENTER_PROFILES_SQL,
        "model_drift": MODEL_DRIFT_SQL,
        "run_config_check": RUN_CONFIG_CHECK_SQL,
        "stream_source": STREAM_SOURCE_SQL,
        "detect_stream": DETECT_STREAM_SQL,
        "stream_detect": STREAM_DETECT_SQL,
        "verdict_merge": ANOMALY_FLAG_SQL,
        "verdict_sink": VERDICT_SINK_SQL,
        "stream_verdict_counts": STREAM_VERDICT_COUNTS_SQL,
        "anomalies_per_minute": ANOMALIES_PER_MINUTE_SQL,
        "signal_lengths": SIGNAL_LENGTHS_SQL,
        "structured_stream_console": STRUCTURED_STREAM_CONSOLE_SQL,
    }
