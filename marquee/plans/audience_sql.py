"""Reference SQL of the audience, matching and review reports, for DuckDB.

Each constant is a complete statement over the landed tables, as those of ``segment_sql``,
whose parsed inputs and matches it builds on.  Tests compare the Spark results with them.
"""

from __future__ import annotations

from marquee.plans.segment_sql import DATED_VISITS_SQL, SEGMENT_INPUTS_SQL

ATTRIBUTED_VISITS_SQL = DATED_VISITS_SQL + """
, attributed AS (
  SELECT d.*, b.line_no AS theater, b.catalog_name, b.block
  FROM dated d JOIN best b
    ON b.segment = 'whole' AND d.feed = b.feed AND d.name = b.name
   AND d.city = b.city AND d.state = b.state
)
"""

# ---- matching -----------------------------------------------------------------------

ONE_VENUE_PER_BLOCK_SQL = SEGMENT_INPUTS_SQL + """
SELECT 'feed' AS side, feed AS scope, block, name, city, state, CAST(NULL AS BIGINT) AS line_no
FROM venues
QUALIFY row_number() OVER (PARTITION BY feed, block ORDER BY name DESC, city DESC, state DESC) = 1
UNION ALL
SELECT 'catalog', segment, block, name, city, state, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY segment, block
    ORDER BY rank DESC NULLS LAST, name DESC, city DESC, state DESC, line_no DESC) AS place
  FROM tiers) WHERE place = 1
"""

TIED_BEST_MATCHES_SQL = SEGMENT_INPUTS_SQL + """
SELECT feed, name, city, state, segment, score AS top_score,
       list_sort(list(DISTINCT catalog_name)) AS names
FROM (SELECT *, max(score) OVER (PARTITION BY feed, name, city, state, segment) AS top FROM scores)
WHERE score = top AND accepted GROUP BY ALL HAVING count(DISTINCT catalog_name) > 1
"""

NAME_ONLY_LEAKS_SQL = SEGMENT_INPUTS_SQL + """
, leaks AS (
  SELECT m.segment, m.feed, m.device FROM matched m
  WHERE NOT EXISTS (
    SELECT 1 FROM best b WHERE b.segment = m.segment AND b.feed = m.feed AND b.name = m.name
     AND b.city = m.city AND b.state = m.state)
), added AS (
  SELECT segment, count(*) AS n FROM (SELECT * FROM segments EXCEPT SELECT * FROM segments_by_venue)
  GROUP BY segment
)
SELECT n.segment, f.feed, count(l.segment) AS leaked_visits, count(DISTINCT l.device) AS leaked_devices,
       coalesce(any_value(a.n), 0) AS only_by_leak
FROM segment_names n CROSS JOIN (VALUES ('a'), ('b')) f(feed)
LEFT JOIN leaks l ON l.segment = n.segment AND l.feed = f.feed
LEFT JOIN added a ON a.segment = n.segment
GROUP BY 1, 2
"""

BEST_SCORE_HISTOGRAM_SQL = SEGMENT_INPUTS_SQL + """
, tops AS (
  SELECT feed, name, city, state, max(score) AS top FROM scores WHERE segment = 'whole' GROUP BY ALL
)
SELECT feed, CAST(coalesce(floor(top * 10), -1) AS INTEGER) AS bin, count(*) AS venues,
       sum(visits) AS visits
FROM tops JOIN venues USING (feed, name, city, state) GROUP BY 1, 2
"""

PADDED_STATE_MISSES_SQL = SEGMENT_INPUTS_SQL + """
, relaxed AS (
  SELECT lower(trim(city, ' ')) || ' ' || lower(trim(state, ' ')) AS relaxed_block,
         count(*) AS catalog_rows
  FROM catalog GROUP BY 1
)
SELECT feed, name, city, state, relaxed_block, catalog_rows, visits
FROM venues v JOIN relaxed r
  ON r.relaxed_block = lower(trim(v.city, ' ')) || ' ' || lower(trim(v.state, ' '))
WHERE v.block NOT IN (SELECT block FROM tiers)
"""

# ---- audits ---------------------------------------------------------------------------

LATE_VISITS_SQL = DATED_VISITS_SQL + """
, first_landing AS (
  SELECT *, row_number() OVER (PARTITION BY feed, src_file, line_no ORDER BY received_at NULLS LAST) AS n
  FROM dated
), lags AS (
  SELECT feed, device, CAST(received_at AT TIME ZONE 'UTC' AS DATE) - visit_date AS days
  FROM first_landing WHERE n = 1 AND visit_date IS NOT NULL AND received_at IS NOT NULL
)
SELECT feed, CASE WHEN days < 0 THEN 'negative' WHEN days <= 1 THEN '<=1' WHEN days <= 7 THEN '2-7'
                  WHEN days <= 30 THEN '8-30' ELSE '>30' END AS band,
       count(*) AS lines, count(DISTINCT device) AS devices
FROM lags GROUP BY 1, 2
"""

TOP_DEVICES_BY_VISITS_SQL = SEGMENT_INPUTS_SQL + """
SELECT feed, CAST(row_number() OVER (PARTITION BY feed ORDER BY count(*) DESC, device) AS INTEGER)
         AS position,
       device, count(*) AS visits, count(*) / sum(count(*)) OVER (PARTITION BY feed) AS share
FROM visits GROUP BY feed, device QUALIFY position <= 20
"""

CATALOG_RANK_ISSUES_SQL = SEGMENT_INPUTS_SQL + """
, shared AS (
  SELECT rank FROM catalog GROUP BY rank
  HAVING count(DISTINCT (lower(name), lower(city), lower(state))) > 1
)
SELECT line_no, CASE WHEN rank IS NULL THEN 'unranked' ELSE 'shared' END AS issue,
       seq, rank, name, city, state
FROM catalog WHERE rank IS NULL OR rank IN (SELECT rank FROM shared)
"""

# ---- theaters and markets -----------------------------------------------------------

TOP_THEATERS_BY_STATE_SQL = ATTRIBUTED_VISITS_SQL + """
, counts AS (
  SELECT theater AS line_no, any_value(catalog_name) AS catalog_name,
         count(DISTINCT device) AS devices, count(*) AS visits
  FROM attributed GROUP BY 1
)
SELECT upper(c.state) AS state_key,
       CAST(row_number() OVER (PARTITION BY upper(c.state) ORDER BY devices DESC, visits DESC, line_no)
            AS INTEGER) AS position,
       line_no, catalog_name, devices, visits
FROM counts JOIN catalog c USING (line_no) QUALIFY position <= 5
"""

CIRCUIT_AUDIENCE_SQL = ATTRIBUTED_VISITS_SQL + """
SELECT circuit, count(DISTINCT theater) AS theaters, count(*) AS visits,
       count(DISTINCT device) AS devices
FROM attributed a JOIN catalog c ON c.line_no = a.theater GROUP BY 1
"""

FEED_OVERLAP_VENUES_SQL = ATTRIBUTED_VISITS_SQL + """
SELECT block, catalog_name, count(*) AS devices FROM (
  SELECT block, catalog_name, device FROM attributed GROUP BY ALL HAVING count(DISTINCT feed) = 2)
GROUP BY 1, 2
"""

FEED_COVERAGE_BY_THEATER_SQL = SEGMENT_INPUTS_SQL + """
, reported AS (
  SELECT b.line_no, sum(visits) FILTER (WHERE feed = 'a') AS visits_a,
         sum(visits) FILTER (WHERE feed = 'b') AS visits_b
  FROM best b JOIN venues USING (feed, name, city, state) WHERE segment = 'whole' GROUP BY 1
)
SELECT line_no, rank, name, block, visits_a IS NOT NULL AS matched_a, visits_b IS NOT NULL AS matched_b,
       CASE WHEN visits_a IS NULL AND visits_b IS NULL THEN 'none' WHEN visits_b IS NULL THEN 'a_only'
            WHEN visits_a IS NULL THEN 'b_only' ELSE 'both' END AS coverage,
       coalesce(visits_a, 0) AS visits_a, coalesce(visits_b, 0) AS visits_b
FROM tiers LEFT JOIN reported USING (line_no) WHERE segment = 'whole'
"""

SPELLING_VARIANTS_SQL = SEGMENT_INPUTS_SQL + """
SELECT b.line_no, feed, any_value(catalog_name) AS catalog_name,
       list_sort(list(DISTINCT name)) AS spellings, count(*) AS venues, sum(visits) AS visits
FROM best b JOIN venues USING (feed, name, city, state) WHERE segment = 'whole' GROUP BY 1, 2
"""

UNMATCHED_CATALOG_THEATERS_SQL = SEGMENT_INPUTS_SQL + """
SELECT line_no, rank, name, city, state, block IN (SELECT block FROM venues) AS in_feed_block
FROM tiers
WHERE segment = 'whole' AND line_no NOT IN (SELECT line_no FROM best WHERE segment = 'whole')
"""

UNMATCHED_FEED_VENUES_SQL = SEGMENT_INPUTS_SQL + """
SELECT feed, name, city, state, max(score) AS best_score, any_value(visits) AS visits,
       any_value(devices) AS devices
FROM venues JOIN scores s USING (feed, name, city, state) WHERE s.segment = 'whole'
GROUP BY 1, 2, 3, 4 HAVING NOT bool_or(accepted)
"""

SEGMENT_OS_MIX_SQL = SEGMENT_INPUTS_SQL + """
SELECT segment, CASE lower(os) WHEN 'ios' THEN 'ios' WHEN 'android' THEN 'android'
                     WHEN '' THEN 'unknown' ELSE 'other' END AS os_key,
       count(DISTINCT device) AS devices, count(*) AS visits
FROM matched WHERE feed = 'b' GROUP BY 1, 2
"""

# ---- weeks and days -------------------------------------------------------------------

LABEL_VISIT_WEEKS_SQL = DATED_VISITS_SQL + """
SELECT feed, src_file, line_no, device, visit_date,
       CASE WHEN visit_date BETWEEN DATE '2025-08-08' AND DATE '2025-08-14' THEN 'this_week'
            WHEN visit_date BETWEEN DATE '2025-08-01' AND DATE '2025-08-07' THEN 'last_week' END AS period
FROM dated
"""

WEEKLY_THEATER_SEGMENTS_SQL = DATED_VISITS_SQL + """
SELECT DISTINCT CASE WHEN visit_date >= DATE '2025-08-08' THEN 'this_week' ELSE 'last_week' END AS period,
       segment, device
FROM dated_matched WHERE visit_date BETWEEN DATE '2025-08-01' AND DATE '2025-08-14'
"""

WEEKLY_SEGMENT_CHANGE_SQL = DATED_VISITS_SQL + """
, weeks AS (
  SELECT segment, device, bool_or(visit_date >= DATE '2025-08-08') AS now,
         bool_or(visit_date < DATE '2025-08-08') AS before
  FROM dated_matched WHERE visit_date BETWEEN DATE '2025-08-01' AND DATE '2025-08-14'
  GROUP BY 1, 2
)
SELECT segment, count(*) FILTER (WHERE now AND before) AS retained,
       count(*) FILTER (WHERE now AND NOT before) AS gained,
       count(*) FILTER (WHERE before AND NOT now) AS lost
FROM segment_names LEFT JOIN weeks USING (segment) GROUP BY 1
"""

ROLLING_WEEK_REACH_SQL = DATED_VISITS_SQL + """
, days AS (
  SELECT segment, CAST(unnest(generate_series(DATE '2025-03-01', DATE '2025-08-31', INTERVAL 1 DAY))
                       AS DATE) AS day
  FROM segment_names
), seen AS (SELECT DISTINCT segment, device, visit_date FROM dated_matched)
SELECT d.segment, day, count(DISTINCT device) AS devices
FROM days d LEFT JOIN seen s ON s.segment = d.segment AND visit_date BETWEEN day - 6 AND day
GROUP BY 1, 2
"""

# ---- reviews ----------------------------------------------------------------------------

REVIEWED_PAIRS_SQL = SEGMENT_INPUTS_SQL + """
, verdicts AS (
  SELECT feed, venue_name AS name, venue_city AS city, venue_state, catalog_line_no AS line_no,
         CASE WHEN feed = 'a' THEN regexp_replace(venue_state, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')
              ELSE venue_state END AS state,
         arg_max(verdict, (reviewed_at, review_id)) = 'match' AS label
  FROM match_reviews WHERE verdict IS NOT NULL AND catalog_line_no IS NOT NULL
  GROUP BY ALL
), judged AS (
  SELECT v.feed, label, score, coalesce(accepted, false) AS accepted
  FROM verdicts v LEFT JOIN (SELECT * FROM scores WHERE segment = 'whole') s
    USING (feed, name, city, state, line_no)
)
"""

RULE_PRECISION_RECALL_SQL = REVIEWED_PAIRS_SQL + """
, counts AS (
  SELECT feed, count(*) FILTER (WHERE accepted AND label) AS tp,
         count(*) FILTER (WHERE accepted AND NOT label) AS fp,
         count(*) FILTER (WHERE NOT accepted AND label) AS fn,
         count(*) FILTER (WHERE NOT accepted AND NOT label) AS tn
  FROM judged GROUP BY feed
)
SELECT *, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall FROM counts
"""

CALIBRATED_THRESHOLD_SQL = REVIEWED_PAIRS_SQL + """
, counts AS (
  SELECT i / 20 AS threshold, count(*) FILTER (WHERE score > i / 20 AND label) AS tp,
         count(*) FILTER (WHERE score > i / 20) AS predicted, count(*) FILTER (WHERE label) AS labelled
  FROM judged CROSS JOIN range(20) r(i) GROUP BY 1
)
SELECT threshold, coalesce(2 * tp / nullif(predicted + labelled, 0), 0) AS f1,
       tp / nullif(predicted, 0) AS precision, tp / nullif(labelled, 0) AS recall
FROM counts ORDER BY f1 DESC, threshold LIMIT 1
"""

# ---- visits of both partners, cohorts, combinations -----------------------------------

UNIFIED_VISITS_SQL = ATTRIBUTED_VISITS_SQL + """
SELECT lower(device) AS device_key, block, catalog_name, visit_date,
       count(DISTINCT (src_file, line_no)) FILTER (WHERE feed = 'a') AS reports_a,
       count(DISTINCT (src_file, line_no)) FILTER (WHERE feed = 'b') AS reports_b
FROM attributed WHERE visit_date IS NOT NULL GROUP BY 1, 2, 3, 4
"""

AUDIENCE_CUBE_SQL = DATED_VISITS_SQL + """
, features AS (
  SELECT segment, device, upper(trim(state, ' ')) AS state_key,
         CASE WHEN lower(daytype) IN ('weekday', 'weekend') THEN lower(daytype) ELSE 'other' END
           AS daytype_key,
         CAST(date_trunc('week', visit_date) AS DATE) AS week
  FROM dated_matched WHERE visit_date IS NOT NULL
)
SELECT segment, state_key, daytype_key, week, count(DISTINCT device) AS devices, count(*) AS visits
FROM features GROUP BY segment, CUBE (state_key, daytype_key, week)
"""

COHORT_RETENTION_SQL = DATED_VISITS_SQL + """
, weeks AS (
  SELECT DISTINCT segment, device, CAST(date_trunc('week', visit_date) AS DATE) AS week
  FROM dated_matched WHERE visit_date BETWEEN DATE '2025-03-01' AND DATE '2025-08-31'
), members AS (
  SELECT *, min(week) OVER (PARTITION BY segment, device) AS cohort_week FROM weeks
), cohorts AS (
  SELECT segment, cohort_week, count(DISTINCT device) AS size FROM members GROUP BY 1, 2
), listed AS (
  SELECT *, CAST(unnest(range((DATE '2025-08-31' - cohort_week) // 7 + 1)) AS INTEGER) AS weeks_later
  FROM cohorts
)
SELECT l.segment, l.cohort_week, weeks_later, count(m.device) AS devices,
       count(m.device) / any_value(size) AS share
FROM listed l LEFT JOIN members m
  ON m.segment = l.segment AND m.cohort_week = l.cohort_week AND m.week = l.cohort_week + 7 * weeks_later
GROUP BY 1, 2, 3
"""
