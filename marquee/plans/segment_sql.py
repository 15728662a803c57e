"""Reference SQL of the segment job and its reports, for DuckDB.

Each constant is a complete statement over the landed tables registered as
views (``tab_visit_lines``, ``pipe_visit_lines``, ``theater_lines``,
``match_reviews``).  They restate the job's rules in plain SQL, formulated
independently of the Spark operators: token bags are unnested and counted
instead of intersected as arrays, and acceptance uses the integer form of the
threshold test (``5*shared*(a+b) >= 2*a*b`` for the default 0.2).  Tests run
them in DuckDB and compare with the Spark results.
"""

from __future__ import annotations

# Parsed inputs, venues, tiers, scored pairs, best matches and selections.
SEGMENT_INPUTS_SQL = r"""
WITH
a_split AS (
  SELECT src_file, line_no, received_at, line,
         CASE WHEN rtrim(coalesce(line, ''), chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM tab_visit_lines
),
b_split AS (
  SELECT src_file, line_no, received_at, line,
         CASE WHEN rtrim(coalesce(line, ''), '|') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, '|'), '|') END AS f
  FROM pipe_visit_lines
),
c_split AS (
  SELECT line_no, line,
         CASE WHEN rtrim(coalesce(line, ''), chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM theater_lines
),
feed_a AS (
  SELECT 'a' AS feed, src_file, line_no, received_at, f[1] AS device, f[2] AS type,
         f[3] AS date, f[4] AS daytype, f[5] AS name, f[6] AS city,
         regexp_replace(f[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS state,
         CAST(NULL AS VARCHAR) AS os
  FROM a_split WHERE len(f) >= 7
),
feed_b AS (
  SELECT 'b' AS feed, src_file, line_no, received_at, f[1] AS device, CAST(NULL AS VARCHAR) AS type,
         f[2] AS date, f[3] AS daytype, f[7] AS name, f[11] AS city, f[12] AS state,
         regexp_replace(f[14], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS os
  FROM b_split WHERE len(f) >= 14
),
visits AS (SELECT * FROM feed_a UNION ALL SELECT * FROM feed_b),
catalog AS (
  SELECT line_no, f[1] AS seq, f[2] AS circuit, f[3] AS name, f[4] AS address, f[5] AS city,
         f[6] AS state, f[7] AS area,
         regexp_replace(f[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS boxoffice,
         CASE WHEN regexp_matches(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                  '^[+-]?[0-9]+$')
              THEN TRY_CAST(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER)
         END AS rank
  FROM c_split WHERE len(f) >= 8
),
tiers AS (
  SELECT 'whole' AS segment, line_no, rank, name, city, state,
         lower(city) || ' ' || lower(state) AS block
  FROM catalog
  UNION ALL
  SELECT CASE WHEN rank <= 99 THEN 'group1' WHEN rank <= 249 THEN 'group2' ELSE 'group3' END,
         line_no, rank, name, city, state, lower(city) || ' ' || lower(state)
  FROM catalog WHERE rank IS NOT NULL
),
venues AS (
  SELECT feed, name, city, state, lower(city) || ' ' || lower(state) AS block,
         count(*) AS visits, count(DISTINCT device) AS devices
  FROM visits GROUP BY feed, name, city, state
),
pairs AS (
  SELECT v.feed, v.name, v.city, v.state, v.block, t.segment, t.line_no, t.rank,
         t.name AS catalog_name
  FROM venues v JOIN tiers t ON v.block = t.block
),
all_names AS (
  SELECT DISTINCT name AS nm FROM pairs UNION SELECT DISTINCT catalog_name FROM pairs
),
name_bags AS (
  SELECT nm,
         CASE WHEN nm = '' THEN ['']
              WHEN rtrim(nm, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(lower(nm), ' '), ' ') END AS toks
  FROM all_names
),
name_tokens AS (
  SELECT nm, tok, count(*) AS n
  FROM (SELECT nm, unnest(toks) AS tok FROM name_bags)
  GROUP BY nm, tok
),
shared_counts AS (
  SELECT p.name, p.catalog_name, sum(least(l.n, r.n)) AS shared
  FROM (SELECT DISTINCT name, catalog_name FROM pairs) p
  JOIN name_tokens l ON l.nm = p.name
  JOIN name_tokens r ON r.nm = p.catalog_name AND r.tok = l.tok
  GROUP BY p.name, p.catalog_name
),
counted AS (
  SELECT p.*, CAST(coalesce(s.shared, 0) AS INTEGER) AS shared,
         CAST(len(lb.toks) AS INTEGER) AS a, CAST(len(rb.toks) AS INTEGER) AS b
  FROM pairs p
  LEFT JOIN shared_counts s ON s.name = p.name AND s.catalog_name = p.catalog_name
  JOIN name_bags lb ON lb.nm = p.name
  JOIN name_bags rb ON rb.nm = p.catalog_name
),
scores AS (
  SELECT *,
         CASE WHEN a > 0 AND b > 0 THEN
           CAST(CAST(shared AS FLOAT) / CAST(a AS FLOAT) + CAST(shared AS FLOAT) / CAST(b AS FLOAT)
                AS DOUBLE) / 2 END AS score,
         coalesce(a > 0 AND b > 0 AND 5 * shared * (a + b) >= 2 * a * b, false) AS accepted
  FROM counted
),
ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY feed, name, city, state, segment
           ORDER BY score DESC, rank ASC NULLS LAST, catalog_name, line_no) AS rn
  FROM scores WHERE accepted
),
best AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
accepted_names AS (
  SELECT feed, segment, name, count(DISTINCT (city, state)) AS venues
  FROM best GROUP BY feed, segment, name
),
matched AS (
  SELECT v.*, k.segment
  FROM visits v JOIN (SELECT DISTINCT feed, segment, name FROM best) k
    ON v.feed = k.feed AND v.name = k.name
),
matched_by_venue AS (
  SELECT v.*, k.segment
  FROM visits v JOIN (SELECT DISTINCT feed, segment, name, city, state FROM best) k
    ON v.feed = k.feed AND v.name = k.name AND v.city = k.city AND v.state = k.state
),
segments AS (SELECT DISTINCT segment, device FROM matched),
segments_by_venue AS (SELECT DISTINCT segment, device FROM matched_by_venue),
segment_names AS (
  SELECT * FROM (VALUES ('group1'), ('group2'), ('group3'), ('whole')) AS s(segment)
)
"""

PARSED_TAB_VISITS_SQL = SEGMENT_INPUTS_SQL + """
SELECT src_file, line_no, device, type, date, daytype, name, city, state FROM feed_a
"""

PARSED_PIPE_VISITS_SQL = SEGMENT_INPUTS_SQL + """
SELECT src_file, line_no, device, date, daytype, name, city, state, os FROM feed_b
"""

PARSED_CATALOG_SQL = SEGMENT_INPUTS_SQL + """
SELECT line_no, seq, circuit, name, address, city, state, area, boxoffice, rank FROM catalog
"""

REJECTED_LINES_SQL = SEGMENT_INPUTS_SQL + """
SELECT 'a' AS source, src_file, line_no, CAST(len(f) AS INTEGER) AS fields,
       CASE WHEN len(f) = 0 THEN 'blank' ELSE 'short' END AS reason, line
FROM a_split WHERE len(f) < 7
UNION ALL
SELECT 'b', src_file, line_no, CAST(len(f) AS INTEGER),
       CASE WHEN len(f) = 0 THEN 'blank' ELSE 'short' END, line
FROM b_split WHERE len(f) < 14
UNION ALL
SELECT 'catalog', CAST(NULL AS VARCHAR), line_no, CAST(len(f) AS INTEGER),
       CASE WHEN len(f) = 0 THEN 'blank' ELSE 'short' END, line
FROM c_split WHERE len(f) < 8
"""

FEED_VENUES_SQL = SEGMENT_INPUTS_SQL + """
SELECT feed, name, city, state, block, visits, devices FROM venues
"""

CATALOG_TIERS_SQL = SEGMENT_INPUTS_SQL + """
SELECT segment, line_no, rank, name, city, state, block FROM tiers
"""

BLOCK_INVENTORY_SQL = SEGMENT_INPUTS_SQL + """
, fv AS (
  SELECT block, count(*) FILTER (WHERE feed = 'a') AS venues_a,
         count(*) FILTER (WHERE feed = 'b') AS venues_b
  FROM venues GROUP BY block
), cv AS (
  SELECT block, count(*) AS catalog_rows FROM tiers WHERE segment = 'whole' GROUP BY block
)
SELECT coalesce(fv.block, cv.block) AS block,
       coalesce(venues_a, 0) AS venues_a, coalesce(venues_b, 0) AS venues_b,
       coalesce(catalog_rows, 0) AS catalog_rows,
       coalesce(venues_a, 0) * coalesce(catalog_rows, 0) AS pairs_a,
       coalesce(venues_b, 0) * coalesce(catalog_rows, 0) AS pairs_b
FROM fv FULL OUTER JOIN cv ON fv.block = cv.block
"""

CANDIDATE_PAIRS_SQL = SEGMENT_INPUTS_SQL + """
SELECT feed, name, city, state, block, segment, line_no, rank, catalog_name FROM pairs
"""

NAME_SCORES_SQL = SEGMENT_INPUTS_SQL + """
SELECT feed, name, city, state, segment, line_no, catalog_name, shared, a, b, score, accepted
FROM scores
"""

BEST_MATCHES_SQL = SEGMENT_INPUTS_SQL + """
SELECT feed, name, city, state, segment, line_no, rank, catalog_name, score FROM best
"""

ACCEPTED_NAMES_SQL = SEGMENT_INPUTS_SQL + """
SELECT feed, segment, name, venues FROM accepted_names
"""

MATCHED_VISITS_SQL = SEGMENT_INPUTS_SQL + """
SELECT feed, segment, src_file, line_no, device, date, daytype, name, city, state, os FROM matched
"""

THEATER_SEGMENTS_SQL = SEGMENT_INPUTS_SQL + """
SELECT segment, device FROM segments
"""

THEATER_SEGMENTS_BY_VENUE_SQL = SEGMENT_INPUTS_SQL + """
SELECT segment, device FROM segments_by_venue
"""

SEGMENT_SIZES_SQL = SEGMENT_INPUTS_SQL + """
SELECT n.segment, count(s.device) AS devices
FROM segment_names n LEFT JOIN segments s ON s.segment = n.segment
GROUP BY n.segment
"""

FEED_OVERLAP_SEGMENTS_SQL = SEGMENT_INPUTS_SQL + """
SELECT segment, device FROM matched GROUP BY segment, device HAVING count(DISTINCT feed) = 2
"""

SEGMENT_FEED_BREAKDOWN_SQL = SEGMENT_INPUTS_SQL + """
, per_device AS (
  SELECT segment, device, bool_or(feed = 'a') AS in_a, bool_or(feed = 'b') AS in_b
  FROM matched GROUP BY segment, device
)
SELECT n.segment,
       count(*) FILTER (WHERE in_a AND NOT in_b) AS a_only,
       count(*) FILTER (WHERE in_b AND NOT in_a) AS b_only,
       count(*) FILTER (WHERE in_a AND in_b) AS both,
       count(p.device) AS total
FROM segment_names n LEFT JOIN per_device p ON p.segment = n.segment
GROUP BY n.segment
"""

SEGMENT_MEMBERSHIP_SQL = SEGMENT_INPUTS_SQL + """
SELECT device,
       bool_or(segment = 'group1') AS in_group1, bool_or(segment = 'group2') AS in_group2,
       bool_or(segment = 'group3') AS in_group3, bool_or(segment = 'whole') AS in_whole,
       CAST(count(*) FILTER (WHERE segment <> 'whole') AS INTEGER) AS tiers
FROM segments GROUP BY device
"""

SEGMENT_PAIR_OVERLAP_SQL = SEGMENT_INPUTS_SQL + """
, pairs_of AS (
  SELECT l.segment AS left_segment, r.segment AS right_segment
  FROM segment_names l JOIN segment_names r ON l.segment < r.segment
), counts AS (
  SELECT p.left_segment, p.right_segment,
         (SELECT count(*) FROM segments x JOIN segments y ON x.device = y.device
           WHERE x.segment = p.left_segment AND y.segment = p.right_segment) AS common,
         (SELECT count(DISTINCT device) FROM segments
           WHERE segment = p.left_segment OR segment = p.right_segment) AS either
  FROM pairs_of p
)
SELECT left_segment, right_segment, common, either,
       CASE WHEN either > 0 THEN common / either END AS jaccard
FROM counts
"""

# ---- audits and audience reports ---------------------------------------------------

LANDED_LINES_SQL = SEGMENT_INPUTS_SQL + """
, landed AS (
  SELECT 'a' AS feed, src_file, line_no, received_at, line, len(f) >= 7 AS kept,
         regexp_replace(line, '\\r$', '') = 'device' || chr(9) || 'type' || chr(9) || 'date'
           || chr(9) || 'daytype' || chr(9) || 'name' || chr(9) || 'city' || chr(9) || 'state'
           AS header
  FROM a_split
  UNION ALL
  SELECT 'b', src_file, line_no, received_at, line, len(f) >= 14,
         regexp_replace(line, '\\r$', '')
           = 'device|date|daytype|hour|lat|lon|name|category|dwell|zip|city|state|country|os'
  FROM b_split
)
"""

DELIVERY_LOAD_AUDIT_SQL = LANDED_LINES_SQL + """
SELECT feed, src_file, count(*) AS landed_lines, count(DISTINCT line_no) AS distinct_lines,
       count(*) FILTER (WHERE kept) AS kept_lines, count(*) FILTER (WHERE NOT kept) AS rejected_lines,
       count(DISTINCT received_at) + max(CASE WHEN received_at IS NULL THEN 1 ELSE 0 END) AS loads,
       min(received_at) AS first_received, max(received_at) AS last_received,
       count(*) FILTER (WHERE header) AS header_lines
FROM landed GROUP BY feed, src_file
"""

DEDUP_LANDED_LINES_SQL = LANDED_LINES_SQL + """
SELECT feed, src_file, line_no, min(received_at) AS received_at,
       arg_min(line, coalesce(received_at, TIMESTAMPTZ '9999-12-31 00:00:00+00')) AS line
FROM landed GROUP BY feed, src_file, line_no
"""

REDELIVERED_FILES_SQL = LANDED_LINES_SQL + """
, copies AS (
  SELECT feed, src_file, max(n) AS loads FROM (
    SELECT feed, src_file, line_no, count(*) AS n FROM landed GROUP BY ALL) GROUP BY ALL
), times AS (
  SELECT feed, src_file, count(DISTINCT received_at) AS landings,
         min(received_at) AS first_received, max(received_at) AS last_received
  FROM landed GROUP BY ALL
)
SELECT c.feed, c.src_file, loads, first_received, last_received,
       (epoch_us(last_received) - epoch_us(first_received)) / 3.6e9 AS gap_hours
FROM copies c JOIN times t USING (feed, src_file)
WHERE landings >= 2 OR loads >= 2
"""

DATED_VISITS_SQL = SEGMENT_INPUTS_SQL + """
, dated AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN TRY_CAST(date AS DATE) END AS visit_date
  FROM visits
), dated_matched AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN TRY_CAST(date AS DATE) END AS visit_date
  FROM matched
)
"""

VISIT_DATE_QUALITY_SQL = DATED_VISITS_SQL + """
SELECT feed, CASE WHEN visit_date IS NULL THEN 'invalid'
                  WHEN visit_date BETWEEN DATE '2025-03-01' AND DATE '2025-08-31' THEN 'in_span'
                  ELSE 'out_of_span' END AS quality,
       count(*) AS rows, count(DISTINCT device) AS devices
FROM dated GROUP BY ALL
"""

DEVICE_FIRST_SEEN_SQL = DATED_VISITS_SQL + """
SELECT feed, device, min(visit_date) AS first_visit, min(received_at) AS first_received,
       count(*) AS visits
FROM dated GROUP BY feed, device
"""

FEED_DAILY_VOLUME_SQL = DATED_VISITS_SQL + """
SELECT feed, visit_date, count(*) AS visits, count(DISTINCT device) AS devices,
       count(DISTINCT (name, city, state)) AS venues
FROM dated WHERE visit_date IS NOT NULL GROUP BY feed, visit_date
"""

CATALOG_DUPLICATE_VENUES_SQL = SEGMENT_INPUTS_SQL + """
SELECT lower(city) || ' ' || lower(state) AS block, lower(name) AS name_lower, count(*) AS copies,
       list_sort(list(line_no)) AS line_nos,
       list_sort(list(DISTINCT rank) FILTER (WHERE rank IS NOT NULL)) AS ranks
FROM catalog GROUP BY 1, 2 HAVING count(*) >= 2
"""

THEATER_AUDIENCE_SQL = SEGMENT_INPUTS_SQL + """
, attributed AS (
  SELECT v.feed, v.device, b.line_no, b.rank, b.catalog_name, b.block
  FROM visits v JOIN best b
    ON b.segment = 'whole' AND v.feed = b.feed AND v.name = b.name
   AND v.city = b.city AND v.state = b.state
)
SELECT line_no, any_value(rank) AS rank, any_value(catalog_name) AS catalog_name,
       any_value(block) AS block, count(*) AS visits, count(DISTINCT device) AS devices,
       count(DISTINCT device) FILTER (WHERE feed = 'a') AS devices_a,
       count(DISTINCT device) FILTER (WHERE feed = 'b') AS devices_b
FROM attributed GROUP BY line_no
"""

SEGMENT_STATE_REACH_SQL = SEGMENT_INPUTS_SQL + """
SELECT segment, upper(trim(state, ' ')) AS state_key, count(DISTINCT device) AS devices,
       count(*) AS visits
FROM matched GROUP BY 1, 2
"""

SEGMENT_DAYTYPE_MIX_SQL = SEGMENT_INPUTS_SQL + """
SELECT segment, CASE WHEN lower(daytype) IN ('weekday', 'weekend') THEN lower(daytype)
                     ELSE 'other' END AS daytype_key,
       count(*) AS visits, count(DISTINCT device) AS devices
FROM matched GROUP BY 1, 2
"""

DAILY_SEGMENT_REACH_SQL = DATED_VISITS_SQL + """
SELECT segment, visit_date, count(DISTINCT device) AS devices, count(*) AS visits
FROM dated_matched WHERE visit_date IS NOT NULL GROUP BY 1, 2
"""

REPEAT_VISITORS_SQL = DATED_VISITS_SQL + """
SELECT segment, device, count(DISTINCT visit_date) AS days, count(*) AS visits,
       min(visit_date) AS first_date, max(visit_date) AS last_date
FROM dated_matched WHERE visit_date IS NOT NULL GROUP BY 1, 2
HAVING count(DISTINCT visit_date) >= 2
"""

VISIT_FREQUENCY_SQL = SEGMENT_INPUTS_SQL + """
, per_device AS (
  SELECT segment, device, count(*) AS n
  FROM (SELECT DISTINCT feed, segment, src_file, line_no, device FROM matched)
  GROUP BY 1, 2
)
SELECT segment, CASE WHEN n = 1 THEN '1' WHEN n = 2 THEN '2' WHEN n <= 5 THEN '3-5'
                     WHEN n <= 10 THEN '6-10' ELSE '11+' END AS bucket,
       count(*) AS devices, sum(n) AS visits
FROM per_device GROUP BY 1, 2
"""

REVIEW_CONSENSUS_SQL = """
SELECT feed, venue_name, venue_city, venue_state, catalog_line_no,
       arg_max(verdict, (reviewed_at, review_id)) AS verdict, count(*) AS reviews,
       bool_or(verdict = 'match') AND bool_or(verdict = 'no_match') AS conflicting
FROM match_reviews WHERE verdict IS NOT NULL AND catalog_line_no IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
"""

INPUT_VIEW_PROFILE_SQL = SEGMENT_INPUTS_SQL + """
, columns AS (
  SELECT view, position, field FROM (
    SELECT 'feed_a' AS view, ['device', 'type', 'date', 'daytype', 'name', 'city', 'state'] AS f
    UNION ALL SELECT 'feed_b', ['device', 'date', 'daytype', 'name', 'city', 'state', 'os']
    UNION ALL SELECT 'catalog',
      ['seq', 'circuit', 'name', 'address', 'city', 'state', 'area', 'boxoffice']
  ), unnest(f) WITH ORDINALITY AS u(field, position)
), cells AS (
  SELECT 'feed_a' AS view, field, value FROM (
    UNPIVOT (SELECT device, type, date, daytype, name, city, state FROM feed_a)
    ON COLUMNS(*) INTO NAME field VALUE value)
  UNION ALL
  SELECT 'feed_b', field, value FROM (
    UNPIVOT (SELECT device, date, daytype, name, city, state, os FROM feed_b)
    ON COLUMNS(*) INTO NAME field VALUE value)
  UNION ALL
  SELECT 'catalog', field, value FROM (
    UNPIVOT (SELECT seq, circuit, name, address, city, state, area, boxoffice FROM catalog)
    ON COLUMNS(*) INTO NAME field VALUE value)
)
SELECT view, position, field, count(value) AS rows, count(*) FILTER (WHERE value = '') AS empty_rows,
       count(DISTINCT value) AS distinct_values
FROM columns LEFT JOIN cells USING (view, field) GROUP BY 1, 2, 3
"""

THEATERS_SHARING_AUDIENCE_SQL = SEGMENT_INPUTS_SQL + """
, seen AS (
  SELECT DISTINCT b.line_no, v.device
  FROM visits v JOIN best b
    ON b.segment = 'whole' AND v.feed = b.feed AND v.name = b.name
   AND v.city = b.city AND v.state = b.state
), shared AS (
  SELECT x.line_no, y.line_no AS other_line_no, count(*) AS shared
  FROM seen x JOIN seen y ON x.device = y.device AND x.line_no <> y.line_no GROUP BY 1, 2
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY line_no ORDER BY shared DESC, other_line_no) AS position
  FROM shared
)
SELECT line_no, position, other_line_no, shared, shared / devices AS share
FROM placed JOIN (SELECT line_no, count(*) AS devices FROM seen GROUP BY 1) USING (line_no)
WHERE position <= 5
"""

SEGMENT_MEMBERSHIP_PERIODS_SQL = DATED_VISITS_SQL + """
, days AS (
  SELECT DISTINCT segment, device, visit_date FROM dated_matched WHERE visit_date IS NOT NULL
), firsts AS (
  SELECT segment, device, visit_date AS start_date,
         lead(visit_date) OVER (PARTITION BY segment, device ORDER BY visit_date) AS next_start
  FROM days d
  WHERE NOT EXISTS (
    SELECT 1 FROM days e WHERE e.segment = d.segment AND e.device = d.device
     AND e.visit_date < d.visit_date AND e.visit_date >= d.visit_date - 38)
)
SELECT f.segment, f.device, start_date, max(visit_date) + 37 AS end_date, count(*) AS visit_days
FROM firsts f JOIN days d
  ON d.segment = f.segment AND d.device = f.device AND d.visit_date >= start_date
 AND (next_start IS NULL OR d.visit_date < next_start)
GROUP BY 1, 2, 3
"""

SAME_THEATER_OVERLAP_SQL = SEGMENT_INPUTS_SQL + """
, seen AS (
  SELECT DISTINCT b.segment, v.device, v.feed, b.block, b.catalog_name
  FROM visits v JOIN best b
    ON v.feed = b.feed AND v.name = b.name AND v.city = b.city AND v.state = b.state
)
SELECT segment, device, count(*) AS theaters
FROM (SELECT * FROM seen WHERE feed = 'a') x
JOIN (SELECT * FROM seen WHERE feed = 'b') y USING (segment, device, block, catalog_name)
GROUP BY 1, 2
"""

WEEKLY_SEGMENT_DELIVERY_SQL = DATED_VISITS_SQL + """
, weeks AS (
  SELECT segment, device, bool_or(visit_date >= DATE '2025-08-08') AS now,
         bool_or(visit_date < DATE '2025-08-08') AS before
  FROM dated_matched WHERE visit_date BETWEEN DATE '2025-08-01' AND DATE '2025-08-14'
  GROUP BY 1, 2
)
SELECT segment, device, CASE WHEN now AND before THEN 'keep' WHEN now THEN 'add' ELSE 'remove' END
         AS action
FROM weeks
"""

DEVICES_BY_STATE_SQL = SEGMENT_INPUTS_SQL + """
SELECT DISTINCT segment, upper(trim(state, ' ')) AS state_key, device FROM matched
"""

DEVICE_CASE_LINKS_SQL = SEGMENT_INPUTS_SQL + """
, keyed AS (
  SELECT lower(device) AS device_key, list_sort(list(DISTINCT device) FILTER (WHERE feed = 'a'))
           AS spellings_a,
         list_sort(list(DISTINCT device) FILTER (WHERE feed = 'b')) AS spellings_b,
         count(*) FILTER (WHERE feed = 'a') AS visits_a, count(*) FILTER (WHERE feed = 'b') AS visits_b
  FROM visits GROUP BY 1
)
SELECT *, len(list_intersect(spellings_a, spellings_b)) = 0 AS lost
FROM keyed WHERE visits_a > 0 AND visits_b > 0
 AND len(list_distinct(list_concat(spellings_a, spellings_b))) > 1
"""

VISIT_HISTORY_SQL = DATED_VISITS_SQL + """
SELECT feed, device, visit_date, daytype, name, city, state, os,
       count(DISTINCT (src_file, line_no)) AS lines, min(received_at) AS first_received
FROM dated WHERE visit_date IS NOT NULL GROUP BY ALL
"""

REVIEWED_VENUE_MAP_SQL = SEGMENT_INPUTS_SQL + """
, decided AS (
  SELECT r.feed, r.venue_name AS name, r.venue_city AS city,
         CASE WHEN r.feed = 'a' THEN regexp_replace(r.venue_state, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')
              ELSE r.venue_state END AS state,
         c.name AS theater_name, c.city AS theater_city, c.state AS theater_state,
         arg_max(verdict, (reviewed_at, review_id)) AS verdict,
         max((reviewed_at, review_id)) AS decided_at
  FROM match_reviews r JOIN catalog c ON c.line_no = r.catalog_line_no
  WHERE verdict IS NOT NULL GROUP BY 1, 2, 3, 4, 5, 6, 7
), placed AS (
  SELECT s.feed, s.name, s.city, s.state, 'rule' AS source, c.name AS theater_name,
         c.city AS theater_city, c.state AS theater_state, 1 AS place,
         row_number() OVER (PARTITION BY s.feed, s.name, s.city, s.state
           ORDER BY score DESC, s.rank NULLS LAST, catalog_name, s.line_no) AS turn
  FROM scores s JOIN catalog c USING (line_no)
  WHERE segment = 'whole' AND accepted AND NOT EXISTS (
    SELECT 1 FROM decided d WHERE verdict = 'no_match' AND d.feed = s.feed AND d.name = s.name
     AND d.city = s.city AND d.state = s.state AND d.theater_name = c.name
     AND d.theater_city = c.city AND d.theater_state = c.state)
  UNION ALL
  SELECT feed, name, city, state, 'review', theater_name, theater_city, theater_state, 0,
         row_number() OVER (PARTITION BY feed, name, city, state ORDER BY decided_at DESC)
  FROM decided WHERE verdict = 'match'
  UNION ALL
  SELECT feed, name, city, state, 'none', NULL, NULL, NULL, 2, 1 FROM venues
)
SELECT v.feed, v.name, v.city, v.state, source, theater_name, theater_city, theater_state
FROM venues v JOIN placed p USING (feed, name, city, state)
QUALIFY row_number() OVER (PARTITION BY v.feed, v.name, v.city, v.state ORDER BY place, turn) = 1
"""

DAILY_REACH_ON_TIME_SQL = DATED_VISITS_SQL + """
SELECT segment, visit_date, count(DISTINCT device) AS devices, count(*) AS visits
FROM dated_matched
WHERE epoch_us(received_at) < epoch_us(CAST(visit_date + 4 AS TIMESTAMP)) GROUP BY 1, 2
"""
