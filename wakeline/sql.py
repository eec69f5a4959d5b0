"""SQL (DuckDB dialect) stating what some jobs return.

Each constant computes one job's result over the input tables registered as
views under their own names; tests compare the Spark job with it. Jobs whose
result SQL cannot state plainly (the outlier fixpoints, streams, sketches)
are checked against a brute-force restatement or by their laws instead.
"""

# Raw reports with roles bound, NaN coordinates nulled, Web Mercator x, y.
def _normalised(source: str = "ais_reports", project: bool = True, gap: float = 1800) -> str:
    """CTEs n (roles bound, NaN nulled), p (with x, y), d (first per (id, t)), c (complete),
    s and l (dt and legs over the complete rows)."""
    if project:
        xy = """CASE WHEN lon IS NOT NULL AND lat IS NOT NULL AND abs(lon) <= 180 AND abs(lat) < 90
         THEN 6378137 * radians(lon) END AS x,
    CASE WHEN lon IS NOT NULL AND lat IS NOT NULL AND abs(lon) <= 180 AND abs(lat) < 90
         THEN 6378137 * ln(tan(pi() / 4 + radians(lat) / 2)) END AS y"""
    else:
        xy = """CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN lon END AS x,
    CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN lat END AS y"""
    return f"""
n AS (
  SELECT report_id, shipid AS id, t,
         CASE WHEN isnan(lon) THEN NULL ELSE lon END AS lon,
         CASE WHEN isnan(lat) THEN NULL ELSE lat END AS lat,
         sog, cog, heading, nav_status
  FROM {source}
), p AS (
  SELECT *,
    {xy}
  FROM n
), d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, t ORDER BY report_id) AS rn
    FROM p WHERE id IS NOT NULL AND t IS NOT NULL) WHERE rn = 1
), c AS (
  SELECT * EXCLUDE (rn) FROM d WHERE x IS NOT NULL AND y IS NOT NULL
), s AS (
  SELECT *, CAST(t - lag(t) OVER w AS DOUBLE) AS dt
  FROM c WINDOW w AS (PARTITION BY id ORDER BY t, report_id)
), l AS (
  SELECT *, CAST(sum(CASE WHEN dt IS NULL OR dt > {gap!r} THEN 1 ELSE 0 END)
             OVER (PARTITION BY id ORDER BY t, report_id ROWS UNBOUNDED PRECEDING) - 1 AS BIGINT) AS leg_seq
  FROM s
)"""


_NORMALISED = _normalised()

LOAD_NORMALISE_REPORTS_SQL = f"WITH {_NORMALISED} SELECT report_id, id, t, lon, lat, x, y, sog, cog, heading, nav_status FROM p"

PROJECT_WEB_MERCATOR_SQL = f"WITH {_NORMALISED} SELECT report_id, x, y FROM p"

VALIDATE_REPORTS_SQL = """
SELECT report_id, CASE
  WHEN shipid IS NULL THEN 'null_id'
  WHEN t IS NULL THEN 'null_time'
  WHEN lon IS NULL OR lat IS NULL OR isnan(lon) OR isnan(lat) THEN 'missing_position'
  WHEN abs(lon) > 180 OR abs(lat) >= 90 THEN 'impossible_position' END AS reason
FROM ais_reports
WHERE shipid IS NULL OR t IS NULL OR lon IS NULL OR lat IS NULL OR isnan(lon) OR isnan(lat)
   OR abs(lon) > 180 OR abs(lat) >= 90
"""

DEDUP_FIRST_REPORT_SQL = f"WITH {_NORMALISED} SELECT report_id, id, t, lon, lat FROM d"

DROP_MISSING_COORDINATES_SQL = f"WITH {_NORMALISED} SELECT report_id, id, t, x, y FROM c"

STEP_KINEMATICS_BY_VESSEL_SQL = f"""WITH {_NORMALISED}, k AS (
  SELECT report_id, id, t, CAST(t - lag(t) OVER w AS DOUBLE) AS dt,
         x - lag(x) OVER w AS dlon, y - lag(y) OVER w AS dlat
  FROM c WINDOW w AS (PARTITION BY id ORDER BY t, report_id))
SELECT *, sqrt(dlon * dlon + dlat * dlat) AS dist_m,
       sqrt(dlon * dlon + dlat * dlat) / nullif(dt, 0) AS speed FROM k"""

STEP_KINEMATICS_BY_LEG_SQL = f"""WITH {_NORMALISED}, k AS (
  SELECT report_id, id, leg_seq, t, CAST(t - lag(t) OVER w AS DOUBLE) AS dt,
         x - lag(x) OVER w AS dlon, y - lag(y) OVER w AS dlat
  FROM l WINDOW w AS (PARTITION BY id, leg_seq ORDER BY t, report_id))
SELECT *, sqrt(dlon * dlon + dlat * dlat) AS dist_m,
       sqrt(dlon * dlon + dlat * dlat) / nullif(dt, 0) AS speed FROM k"""

LEG_SEGMENTATION_SQL = f"WITH {_NORMALISED} SELECT report_id, id, t, leg_seq FROM l"

GLOBAL_LEG_NUMBERING_SQL = f"""WITH {_NORMALISED}, starts AS (
  SELECT id, leg_seq, CAST(row_number() OVER (ORDER BY t, report_id) - 1 AS BIGINT) AS leg_num
  FROM l WHERE dt IS NULL OR dt > 1800)
SELECT l.report_id, l.id, l.leg_seq, starts.leg_num FROM l JOIN starts USING (id, leg_seq)"""

VESSEL_SIZE_FILTER_SQL = f"""WITH {_NORMALISED}
SELECT report_id, id FROM c WHERE id IN (SELECT id FROM c GROUP BY id HAVING count(*) > 20)"""

DUPLICATE_CONFLICTS_SQL = """
WITH r AS (
  SELECT report_id, shipid AS id, t,
         CASE WHEN isnan(lon) THEN NULL ELSE lon END AS lon,
         CASE WHEN isnan(lat) THEN NULL ELSE lat END AS lat
  FROM ais_reports WHERE shipid IS NOT NULL AND t IS NOT NULL
)
SELECT id, t, count(*) AS n_rows,
       count(DISTINCT coalesce(CAST(lon AS VARCHAR), 'missing') || '|' || coalesce(CAST(lat AS VARCHAR), 'missing')) AS n_positions,
       min(report_id) AS first_report_id,
       bool_or(report_id = first_rid AND (lon IS NULL OR lat IS NULL)) AS first_missing
FROM (SELECT *, min(report_id) OVER (PARTITION BY id, t) AS first_rid FROM r)
GROUP BY id, t HAVING count(*) >= 2
"""

BACKFILL_MERGE_AUDIT_SQL = """
WITH r AS (
  SELECT shipid, t, CASE WHEN isnan(lon) THEN NULL ELSE lon END AS lon,
         CASE WHEN isnan(lat) THEN NULL ELSE lat END AS lat FROM ais_reports
), b AS (
  SELECT report_id, shipid, t, CASE WHEN isnan(lon) THEN NULL ELSE lon END AS lon,
         CASE WHEN isnan(lat) THEN NULL ELSE lat END AS lat FROM ais_backfill
), k AS (
  SELECT CASE
    WHEN b.shipid IS NULL OR b.t IS NULL THEN 'invalid'
    WHEN EXISTS (SELECT 1 FROM r WHERE r.shipid = b.shipid AND r.t = b.t
                 AND r.lon IS NOT DISTINCT FROM b.lon AND r.lat IS NOT DISTINCT FROM b.lat) THEN 'resend'
    WHEN EXISTS (SELECT 1 FROM r WHERE r.shipid = b.shipid AND r.t = b.t) THEN 'conflict'
    ELSE 'new' END AS category
  FROM b
)
SELECT c.category, CAST(count(k.category) AS BIGINT) AS rows
FROM (VALUES ('invalid'), ('resend'), ('conflict'), ('new')) c(category)
LEFT JOIN k USING (category) GROUP BY c.category
"""


def _step_distance(metric: str) -> str:
    if metric == "haversine":
        return """2 * 6371008.8 * asin(sqrt(pow(sin((radians(lat) - radians(lag(lat) OVER w)) / 2), 2)
               + cos(radians(lag(lat) OVER w)) * cos(radians(lat))
               * pow(sin((radians(lon) - radians(lag(lon) OVER w)) / 2), 2)))"""
    return "sqrt((x - lag(x) OVER w) * (x - lag(x) OVER w) + (y - lag(y) OVER w) * (y - lag(y) OVER w))"


def _fixpoint(source: str, name: str, predicate: str, gap: float = 1800, metric: str = "planar") -> str:
    """Recursive CTE: whole-table passes removing rows whose step breaks ``predicate``."""
    return f"""{name} AS (
  SELECT 0 AS pass, report_id, id, t, x, y, lon, lat, true AS more, 0 AS dropped FROM {source}
  UNION ALL
  SELECT pass, report_id, id, t, x, y, lon, lat, more, dropped FROM (
    SELECT pass + 1 AS pass, report_id, id, t, x, y, lon, lat, bool_or(viol) OVER () AS more,
           CAST(count_if(viol) OVER () AS INTEGER) AS dropped, viol FROM (
      SELECT pass, report_id, id, t, x, y, lon, lat,
             coalesce(dt <= {gap!r} AND {predicate}, false) AS viol FROM (
        SELECT pass, report_id, id, t, x, y, lon, lat,
               CAST(t - lag(t) OVER w AS DOUBLE) AS dt,
               {_step_distance(metric)} / CAST(t - lag(t) OVER w AS DOUBLE) AS speed
        FROM {name} WHERE more
        WINDOW w AS (PARTITION BY id ORDER BY t, report_id))))
  WHERE NOT viol
), {name}_final AS (
  SELECT report_id, id, t, x, y, lon, lat FROM {name} WHERE pass = (SELECT max(pass) FROM {name})
)"""


def _clean(min_speed: float = -0.5, max_speed: float = 25.0, gap: float = 1800, min_rows: int = 20,
           source: str = "ais_reports", metric: str = "planar", project: bool = True,
           size: str = "vessel") -> str:
    """CTE text ending in ``kept``: the clean with the given limits."""
    size_rule = (f"k2.id IN (SELECT id FROM k2 GROUP BY id HAVING count(*) > {min_rows})" if size == "vessel"
                 else f"(k2.id, k2.leg_seq) IN (SELECT (id, leg_seq) FROM k2 GROUP BY id, leg_seq "
                      f"HAVING count(*) >= {min_rows})")
    return f"""{_normalised(source, project, gap)}, {_fixpoint("c", "fast", f"speed > {max_speed!r}", gap, metric)},
{_fixpoint("fast_final", "slow", f"speed < {min_speed!r}", gap, metric)}, k AS (
  SELECT report_id, id, t, x, y, lon, lat, CAST(t - lag(t) OVER w AS DOUBLE) AS dt,
         x - lag(x) OVER w AS dlon, y - lag(y) OVER w AS dlat, {_step_distance(metric)} AS dist_m
  FROM slow_final WINDOW w AS (PARTITION BY id ORDER BY t, report_id)
), k2 AS (
  SELECT * EXCLUDE (lon, lat), dist_m / dt AS speed,
         CAST(sum(CASE WHEN dt IS NULL OR dt > {gap!r} THEN 1 ELSE 0 END)
              OVER (PARTITION BY id ORDER BY t, report_id ROWS UNBOUNDED PRECEDING) - 1 AS BIGINT) AS leg_seq
  FROM k
), nums AS (
  SELECT id, leg_seq, CAST(row_number() OVER (ORDER BY t, report_id) - 1 AS BIGINT) AS leg_num
  FROM k2 WHERE dt IS NULL OR dt > {gap!r}
), kept AS (
  SELECT p.report_id, p.id, p.t, p.lon, p.lat, p.x, p.y, p.sog, p.cog, p.heading, p.nav_status,
         k2.dt, k2.dlon, k2.dlat, k2.dist_m, k2.speed, k2.leg_seq, nums.leg_num
  FROM k2 JOIN nums USING (id, leg_seq) JOIN p USING (report_id)
  WHERE {size_rule}
)"""


CLEAN_TRACKS_SQL = f"WITH RECURSIVE {_clean()} SELECT * FROM kept"

TOO_FAST_FILTER_SQL = f"WITH RECURSIVE {_NORMALISED}, {_fixpoint('c', 'fast', 'speed > 25.0')} SELECT report_id, id, t FROM fast_final"

TOO_SLOW_FILTER_SQL = f"""WITH RECURSIVE {_NORMALISED}, {_fixpoint('c', 'fast', 'speed > 25')},
{_fixpoint('fast_final', 'slow', 'speed < 0.5')} SELECT report_id, id, t FROM slow_final"""

LEG_SUMMARY_SQL = f"""WITH RECURSIVE {_clean()}
SELECT id, leg_seq, first(leg_num) AS leg_num, min(t) AS start_t, max(t) AS end_t, max(t) - min(t) AS duration_s,
       count(*) AS n_reports,
       coalesce(sum(CASE WHEN dt <= 1800 THEN dist_m END), 0) AS distance_m,
       coalesce(sum(CASE WHEN dt <= 1800 THEN dist_m END), 0) / nullif(max(t) - min(t), 0) AS mean_speed,
       max(CASE WHEN dt <= 1800 THEN speed END) AS max_speed
FROM kept GROUP BY id, leg_seq"""

VESSEL_SUMMARY_SQL = f"""WITH RECURSIVE {_clean()}
SELECT id, count(*) AS n_reports, count(DISTINCT leg_seq) AS n_legs, min(t) AS first_t, max(t) AS last_t,
       coalesce(sum(CASE WHEN dt <= 1800 THEN dist_m END), 0) AS distance_m
FROM kept GROUP BY id"""

DAILY_DISTANCE_BY_VESSEL_SQL = f"""WITH RECURSIVE {_clean()}
SELECT id, CAST(to_timestamp(t) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_reports,
       coalesce(sum(CASE WHEN dt <= 1800 THEN dist_m END), 0) AS distance_m
FROM kept GROUP BY 1, 2"""

GRID_DENSITY_SQL = f"""WITH RECURSIVE {_clean()}
SELECT CAST(floor(x / 10000) AS BIGINT) AS cell_x, CAST(floor(y / 10000) AS BIGINT) AS cell_y,
       count(*) AS n_reports, count(DISTINCT id) AS n_vessels
FROM kept GROUP BY 1, 2"""

REPORTED_VS_DERIVED_SPEED_SQL = f"""WITH RECURSIVE {_clean()}
SELECT id, count(*) AS n_compared, avg(abs(speed * 3600 / 1852 - sog)) AS mean_abs_diff_kn,
       max(abs(speed * 3600 / 1852 - sog)) AS max_abs_diff_kn
FROM kept WHERE dt <= 1800 AND speed IS NOT NULL AND sog IS NOT NULL AND sog <> 102.3 GROUP BY id"""

REPORT_INTERVAL_PROFILE_SQL = f"""WITH {_NORMALISED}, i AS (
  SELECT id, CAST(t - lag(t) OVER (PARTITION BY id ORDER BY t) AS DOUBLE) AS dt FROM d)
SELECT id, count(*) AS n_reports, min(dt) AS min_dt, quantile_cont(dt, 0.5) AS p50_dt,
       quantile_cont(dt, 0.9) AS p90_dt, max(dt) AS max_dt, count(*) FILTER (WHERE dt > 1800) AS n_gaps
FROM i GROUP BY id"""


KNOT = 1852 / 3600
_VARIANT_COLUMNS = "report_id, id, t, dt, dist_m, speed, leg_seq, leg_num"

CLEAN_TRACKS_HAVERSINE_SQL = f"WITH RECURSIVE {_clean(metric='haversine')} SELECT {_VARIANT_COLUMNS} FROM kept"

CLEAN_TRACKS_KNOTS_SQL = (f"WITH RECURSIVE {_clean(max_speed=25 * KNOT, min_speed=-0.5 * KNOT)} "
                          f"SELECT {_VARIANT_COLUMNS} FROM kept")

CLEAN_TRACKS_UNPROJECTED_SQL = (f"WITH RECURSIVE {_clean(project=False)} "
                                "SELECT report_id, id, t, x, y, dt, dist_m, speed, leg_seq, leg_num FROM kept")

DROP_SHORT_LEGS_SQL = (f"WITH RECURSIVE {_clean(size='leg')} SELECT report_id, id, t, x, y, dt, dlon, dlat, "
                       "dist_m, speed, leg_seq, leg_num FROM kept")

RUN_CLEANING_JOB_SQL = (f"WITH RECURSIVE {_clean()} SELECT report_id, id, t, lon, lat, x, y, dt, dlon, dlat, "
                        "dist_m, speed, leg_seq, leg_num FROM kept")

CLEAN_TRACKS_RESUME_SQL = f"WITH RECURSIVE {_clean()} SELECT report_id, id, t, x, y, dt, dist_m, speed, leg_seq FROM kept"

WRITE_CLEANED_CSV_SQL = (f"WITH RECURSIVE {_clean()} SELECT report_id, id, t, x AS lon, y AS lat, sog, cog, heading, "
                         "nav_status, dt, dlon, dlat, dist_m, speed, leg_num FROM kept")

MERGE_BACKFILL_SQL = (f"WITH RECURSIVE {_clean(source='(SELECT * FROM ais_reports UNION ALL SELECT * FROM ais_backfill)')} "
                      "SELECT report_id, id, t, lon, lat, x, y, dt, dlon, dlat, dist_m, speed, leg_seq FROM kept")

SPLIT_LONG_LEGS_SQL = f"""WITH RECURSIVE {_clean()}
SELECT report_id, id, leg_seq,
       CAST(floor((row_number() OVER (PARTITION BY id, leg_seq ORDER BY t, report_id) - 1) / 1000) AS BIGINT) AS leg_part
FROM kept"""

STEP_BEARING_SQL = f"""WITH RECURSIVE {_clean()}, b AS (
  SELECT report_id, id, leg_seq, degrees(atan2(
           sin(radians(lon) - radians(lag(lon) OVER w)) * cos(radians(lat)),
           cos(radians(lag(lat) OVER w)) * sin(radians(lat))
           - sin(radians(lag(lat) OVER w)) * cos(radians(lat)) * cos(radians(lon) - radians(lag(lon) OVER w)))) AS deg
  FROM kept WINDOW w AS (PARTITION BY id, leg_seq ORDER BY t, report_id))
SELECT report_id, id, leg_seq, ((deg % 360) + 360) % 360 AS bearing FROM b"""

_REJECTED = """rej AS (
  SELECT report_id, id, CASE WHEN id IS NULL THEN 'null_id' ELSE 'null_time' END AS reason
  FROM p WHERE id IS NULL OR t IS NULL
  UNION ALL
  SELECT report_id, id, 'duplicate' FROM (
    SELECT report_id, id, row_number() OVER (PARTITION BY id, t ORDER BY report_id) AS r
    FROM p WHERE id IS NOT NULL AND t IS NOT NULL) WHERE r > 1
  UNION ALL
  SELECT report_id, id, 'missing_position' FROM d WHERE x IS NULL OR y IS NULL
  UNION ALL
  SELECT report_id, id, 'too_fast' FROM c WHERE report_id NOT IN (SELECT report_id FROM fast_final)
  UNION ALL
  SELECT report_id, id, 'too_slow' FROM fast_final WHERE report_id NOT IN (SELECT report_id FROM slow_final)
  UNION ALL
  SELECT report_id, id, 'sparse_vessel' FROM slow_final WHERE report_id NOT IN (SELECT report_id FROM kept)
)"""

REJECTED_REPORTS_SQL = f"WITH RECURSIVE {_clean()}, {_REJECTED} SELECT * FROM rej"

CLEANING_AUDIT_SQL = f"""WITH RECURSIVE {_clean()}, {_REJECTED}, stages AS (
  SELECT 'input' AS stage, count(*) AS rows FROM ais_reports
  UNION ALL SELECT reason, count(*) FROM rej GROUP BY reason
  UNION ALL SELECT 'kept', count(*) FROM kept)
SELECT v.stage, CAST(coalesce(sum(s.rows), 0) AS BIGINT) AS rows
FROM (VALUES ('input'), ('null_id'), ('null_time'), ('duplicate'), ('missing_position'), ('too_fast'),
             ('too_slow'), ('sparse_vessel'), ('kept')) v(stage)
LEFT JOIN stages s USING (stage) GROUP BY v.stage"""

DROP_REASONS_BY_VESSEL_SQL = f"""WITH RECURSIVE {_clean()}, {_REJECTED}, allr AS (
  SELECT id, reason FROM rej WHERE id IS NOT NULL UNION ALL SELECT id, 'kept' FROM kept)
SELECT id, count(*) AS n_input, count_if(reason = 'null_time') AS n_null_time,
       count_if(reason = 'duplicate') AS n_duplicate, count_if(reason = 'missing_position') AS n_missing_position,
       count_if(reason = 'too_fast') AS n_too_fast, count_if(reason = 'too_slow') AS n_too_slow,
       count_if(reason = 'sparse_vessel') AS n_sparse, count_if(reason = 'kept') AS n_kept
FROM allr GROUP BY id"""

OUTLIER_PASS_COUNTS_SQL = f"""WITH RECURSIVE {_clean(min_speed=0.5)}
SELECT DISTINCT 'too_fast' AS phase, CAST(pass AS INTEGER) AS pass, CAST(dropped AS BIGINT) AS rows_dropped
FROM fast WHERE pass > 0 AND dropped > 0
UNION ALL
SELECT DISTINCT 'too_slow', CAST(pass AS INTEGER), CAST(dropped AS BIGINT) FROM slow WHERE pass > 0 AND dropped > 0"""

LONGEST_LEGS_TOP100_SQL = f"""WITH ls AS ({LEG_SUMMARY_SQL})
SELECT CAST(row_number() OVER (ORDER BY distance_m DESC, id, leg_seq) AS INTEGER) AS rank, id, leg_seq,
       distance_m, duration_s
FROM ls ORDER BY distance_m DESC, id, leg_seq LIMIT 100"""

SPEED_PROFILE_BY_NAV_STATUS_SQL = f"""WITH RECURSIVE {_clean()}
SELECT nav_status, count(*) AS n, avg(speed) AS mean_speed, quantile_cont(speed, 0.5) AS p50_speed,
       quantile_cont(speed, 0.95) AS p95_speed
FROM kept WHERE dt <= 1800 AND speed IS NOT NULL GROUP BY nav_status"""

_BY_LEG = """bl AS (
  SELECT report_id, leg_num, CAST(t - lag(t) OVER w AS DOUBLE) AS dt, x - lag(x) OVER w AS dlon,
         y - lag(y) OVER w AS dlat,
         sqrt((x - lag(x) OVER w) * (x - lag(x) OVER w) + (y - lag(y) OVER w) * (y - lag(y) OVER w)) AS dist_m,
         t, x, y
  FROM kept WINDOW w AS (PARTITION BY leg_num ORDER BY t, report_id)
)"""

STATIONARY_SHARE_BY_LEG_SQL = f"""WITH RECURSIVE {_clean()}, {_BY_LEG}
SELECT leg_num, count(*) AS n, 100.0 * sum(CASE WHEN dlat = 0 THEN 1 ELSE 0 END) / count(*) AS pct_zero_dlat,
       100.0 * sum(CASE WHEN dlon = 0 THEN 1 ELSE 0 END) / count(*) AS pct_zero_dlon,
       100.0 * sum(CASE WHEN dist_m / nullif(dt, 0) = 0 THEN 1 ELSE 0 END) / count(*) AS pct_zero_speed
FROM bl GROUP BY leg_num"""

DISTANCE_OVER_TIME_BY_LEG_SQL = f"""WITH RECURSIVE {_clean()}, {_BY_LEG}
SELECT report_id, leg_num,
  CASE WHEN dt IS NOT NULL THEN sum(dt) OVER w END AS dt_cum, dlon, dlat,
  CASE WHEN dist_m IS NOT NULL THEN sum(dist_m) OVER w END AS dist_cum
FROM bl WINDOW w AS (PARTITION BY leg_num ORDER BY t, report_id ROWS UNBOUNDED PRECEDING)"""

_RAW = """raw AS (
  SELECT report_id, id, t, x, y, CAST(t - lag(t) OVER w AS DOUBLE) AS dt,
         x - lag(x) OVER w AS dlon, y - lag(y) OVER w AS dlat
  FROM p WHERE id IS NOT NULL AND t IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY t, report_id)
), raws AS (
  SELECT *, sqrt(dlon * dlon + dlat * dlat) AS dist_m, sqrt(dlon * dlon + dlat * dlat) / nullif(dt, 0) AS speed
  FROM raw
)"""

_MEASURES = "t, x, y, dt, dlon, dlat, dist_m, speed"

NUMERIC_PROFILE_RAW_VS_CLEAN_SQL = f"""WITH RECURSIVE {_clean()}, {_RAW}, views AS (
  SELECT 'raw' AS view, {", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in _MEASURES.split(", "))} FROM raws
  UNION ALL
  SELECT 'clean', {", ".join(f"CAST({m} AS DOUBLE)" for m in _MEASURES.split(", "))} FROM kept
), long AS (UNPIVOT views ON {_MEASURES} INTO NAME measure VALUE value)
SELECT view, measure, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM long GROUP BY view, measure"""

STATIONARY_SHARE_BY_VESSEL_SQL = f"""WITH RECURSIVE {_clean()}, {_RAW}, views AS (
  SELECT 'raw' AS view, id, dlat, dlon, speed FROM raws UNION ALL SELECT 'clean', id, dlat, dlon, speed FROM kept)
SELECT view, id, count(*) AS n, 100.0 * sum(CASE WHEN dlat = 0 THEN 1 ELSE 0 END) / count(*) AS pct_zero_dlat,
       100.0 * sum(CASE WHEN dlon = 0 THEN 1 ELSE 0 END) / count(*) AS pct_zero_dlon, 100.0 * sum(CASE WHEN speed = 0 THEN 1 ELSE 0 END) / count(*) AS pct_zero_speed
FROM views GROUP BY view, id"""

DISTANCE_OVER_TIME_BY_VESSEL_SQL = f"""WITH RECURSIVE {_clean()}, {_RAW}, views AS (
  SELECT 'raw' AS view, report_id, id, t, dt, dlon, dlat, dist_m FROM raws
  UNION ALL SELECT 'clean', report_id, id, t, dt, dlon, dlat, dist_m FROM kept)
SELECT view, report_id, id, CASE WHEN dt IS NOT NULL THEN sum(dt) OVER w END AS dt_cum, dlon, dlat,
       CASE WHEN dist_m IS NOT NULL THEN sum(dist_m) OVER w END AS dist_cum
FROM views WINDOW w AS (PARTITION BY view, id ORDER BY t, report_id ROWS UNBOUNDED PRECEDING)"""

_MASKED = """masked AS (
  SELECT p.report_id, p.id, p.t, p.sog, p.cog, p.heading, p.nav_status,
         (p.report_id IN (SELECT report_id FROM kept)) AS kept,
         CASE WHEN p.report_id IN (SELECT report_id FROM kept) THEN p.lon END AS lon,
         CASE WHEN p.report_id IN (SELECT report_id FROM kept) THEN p.lat END AS lat,
         CASE WHEN p.report_id IN (SELECT report_id FROM kept) THEN p.x END AS x,
         CASE WHEN p.report_id IN (SELECT report_id FROM kept) THEN p.y END AS y
  FROM p WHERE p.id IS NOT NULL AND p.t IS NOT NULL
), ms AS (
  SELECT *, CAST(t - lag(t) OVER w AS DOUBLE) AS dt FROM masked WINDOW w AS (PARTITION BY id ORDER BY t, report_id)
), ml AS (
  SELECT *, CAST(sum(CASE WHEN dt IS NULL OR dt > 1800 THEN 1 ELSE 0 END)
             OVER (PARTITION BY id ORDER BY t, report_id ROWS UNBOUNDED PRECEDING) - 1 AS BIGINT) AS leg_seq
  FROM ms
), mnums AS (
  SELECT id, leg_seq, CAST(row_number() OVER (ORDER BY t, report_id) - 1 AS BIGINT) AS leg_num
  FROM ml WHERE dt IS NULL OR dt > 1800
), repaired AS (
  SELECT ml.*, mnums.leg_num FROM ml JOIN mnums USING (id, leg_seq)
  WHERE ml.id IN (SELECT id FROM ml GROUP BY id HAVING count(*) > 20)
), means AS (
  SELECT *, avg(x) OVER w AS x_mean, avg(y) OVER w AS y_mean FROM repaired
  WINDOW w AS (PARTITION BY id, leg_seq ORDER BY t, report_id ROWS BETWEEN 5 PRECEDING AND 4 FOLLOWING)
)"""

MASK_REJECTED_POSITIONS_SQL = f"WITH RECURSIVE {_clean()}, {_MASKED} SELECT report_id, id, t, lon, lat, x, y, kept FROM masked"

CLEAN_MASK_REPAIR_SQL = (f"WITH RECURSIVE {_clean()}, {_MASKED} SELECT report_id, id, t, lon, lat, x, y, sog, cog, "
                         "heading, nav_status, dt, leg_seq, leg_num, kept FROM repaired")

MASKED_COORDINATE_COUNTS_SQL = (f"WITH RECURSIVE {_clean()}, {_MASKED} SELECT count_if(lat IS NULL) AS missing_lat, "
                                "count_if(lon IS NULL) AS missing_lon FROM repaired")

ROLLING_MEAN_BY_LEG_SQL = f"WITH RECURSIVE {_clean()}, {_MASKED} SELECT report_id, id, leg_seq, x_mean, y_mean FROM means"

CLEAN_FILL_REPAIR_SQL = f"""WITH RECURSIVE {_clean()}, {_MASKED}
SELECT report_id, id, t, lon, lat, coalesce(x, x_mean) AS x, coalesce(y, y_mean) AS y, dt, leg_seq, leg_num,
       (x IS NULL AND x_mean IS NOT NULL) OR (y IS NULL AND y_mean IS NOT NULL) AS filled
FROM means"""


VESSEL_GAP_EVENTS_SQL = f"""WITH RECURSIVE {_clean()}
SELECT id, CAST(t - dt AS BIGINT) AS gap_start_t, t AS gap_end_t, dt AS gap_s, dist_m AS jump_m,
       speed AS implied_speed, leg_seq AS next_leg_seq
FROM kept WHERE dt > 1800"""

_MINUTES = """steps AS (
  SELECT id, leg_seq, t, x, y, lead(t) OVER w AS t2, lead(x) OVER w AS x2, lead(y) OVER w AS y2
  FROM kept WINDOW w AS (PARTITION BY id, leg_seq ORDER BY t)
), times AS (
  SELECT *, unnest(range(CAST(ceil(t / 60.0) * 60 AS BIGINT), coalesce(t2, t + 1), 60)) AS m FROM steps
), minutes AS (
  SELECT id, m AS t, leg_seq, CASE WHEN m = t THEN x ELSE x + (x2 - x) * (m - t) / (t2 - t) END AS x,
         CASE WHEN m = t THEN y ELSE y + (y2 - y) * (m - t) / (t2 - t) END AS y
  FROM times
)"""

RESAMPLE_TRACKS_SQL = f"WITH RECURSIVE {_clean()}, {_MINUTES} SELECT * FROM minutes"

VESSEL_ENCOUNTERS_SQL = f"""WITH RECURSIVE {_clean()}, {_MINUTES}, close AS (
  SELECT a.id AS id_a, b.id AS id_b, a.t, a.x, a.y, sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS d
  FROM minutes a JOIN minutes b ON a.t = b.t AND a.id < b.id
), runs AS (
  SELECT *, t - 60 * row_number() OVER (PARTITION BY id_a, id_b ORDER BY t) AS run FROM close WHERE d <= 1000
)
SELECT id_a, id_b, min(t) AS start_t, max(t) AS end_t, min(d) AS min_dist_m, arg_min(x, t) AS x, arg_min(y, t) AS y
FROM runs GROUP BY id_a, id_b, run"""


def expected_result_sql() -> dict[str, str]:
    """Job name -> SQL stating its result."""
    return {
        "load_normalise_reports": LOAD_NORMALISE_REPORTS_SQL,
        "project_web_mercator": PROJECT_WEB_MERCATOR_SQL,
        "validate_reports": VALIDATE_REPORTS_SQL,
        "dedup_first_report": DEDUP_FIRST_REPORT_SQL,
        "drop_missing_coordinates": DROP_MISSING_COORDINATES_SQL,
        "step_kinematics_by_vessel": STEP_KINEMATICS_BY_VESSEL_SQL,
        "step_kinematics_by_leg": STEP_KINEMATICS_BY_LEG_SQL,
        "leg_segmentation": LEG_SEGMENTATION_SQL,
        "global_leg_numbering": GLOBAL_LEG_NUMBERING_SQL,
        "vessel_size_filter": VESSEL_SIZE_FILTER_SQL,
        "duplicate_conflicts": DUPLICATE_CONFLICTS_SQL,
        "backfill_merge_audit": BACKFILL_MERGE_AUDIT_SQL,
        "clean_tracks": CLEAN_TRACKS_SQL,
        "too_fast_filter": TOO_FAST_FILTER_SQL,
        "too_slow_filter": TOO_SLOW_FILTER_SQL,
        "leg_summary": LEG_SUMMARY_SQL,
        "vessel_summary": VESSEL_SUMMARY_SQL,
        "daily_distance_by_vessel": DAILY_DISTANCE_BY_VESSEL_SQL,
        "grid_density": GRID_DENSITY_SQL,
        "reported_vs_derived_speed": REPORTED_VS_DERIVED_SPEED_SQL,
        "report_interval_profile": REPORT_INTERVAL_PROFILE_SQL,
        "clean_tracks_haversine": CLEAN_TRACKS_HAVERSINE_SQL,
        "clean_tracks_knots": CLEAN_TRACKS_KNOTS_SQL,
        "clean_tracks_unprojected": CLEAN_TRACKS_UNPROJECTED_SQL,
        "drop_short_legs": DROP_SHORT_LEGS_SQL,
        "run_cleaning_job": RUN_CLEANING_JOB_SQL,
        "clean_tracks_resume": CLEAN_TRACKS_RESUME_SQL,
        "write_cleaned_csv": WRITE_CLEANED_CSV_SQL,
        "merge_backfill": MERGE_BACKFILL_SQL,
        "split_long_legs": SPLIT_LONG_LEGS_SQL,
        "step_bearing": STEP_BEARING_SQL,
        "rejected_reports": REJECTED_REPORTS_SQL,
        "cleaning_audit": CLEANING_AUDIT_SQL,
        "drop_reasons_by_vessel": DROP_REASONS_BY_VESSEL_SQL,
        "outlier_pass_counts": OUTLIER_PASS_COUNTS_SQL,
        "longest_legs_top100": LONGEST_LEGS_TOP100_SQL,
        "speed_profile_by_nav_status": SPEED_PROFILE_BY_NAV_STATUS_SQL,
        "stationary_share_by_leg": STATIONARY_SHARE_BY_LEG_SQL,
        "distance_over_time_by_leg": DISTANCE_OVER_TIME_BY_LEG_SQL,
        "numeric_profile_raw_vs_clean": NUMERIC_PROFILE_RAW_VS_CLEAN_SQL,
        "stationary_share_by_vessel": STATIONARY_SHARE_BY_VESSEL_SQL,
        "distance_over_time_by_vessel": DISTANCE_OVER_TIME_BY_VESSEL_SQL,
        "mask_rejected_positions": MASK_REJECTED_POSITIONS_SQL,
        "clean_mask_repair": CLEAN_MASK_REPAIR_SQL,
        "masked_coordinate_counts": MASKED_COORDINATE_COUNTS_SQL,
        "rolling_mean_by_leg": ROLLING_MEAN_BY_LEG_SQL,
        "clean_fill_repair": CLEAN_FILL_REPAIR_SQL,
        "vessel_gap_events": VESSEL_GAP_EVENTS_SQL,
        "resample_tracks": RESAMPLE_TRACKS_SQL,
        "vessel_encounters": VESSEL_ENCOUNTERS_SQL,
    }
