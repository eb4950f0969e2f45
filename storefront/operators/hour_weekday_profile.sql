-- Mean of the date-hour session counts per hour and weekday, rounded half up to 1 decimal.
WITH d AS (
  SELECT CAST(created_at AS DATE) AS date, isodow(created_at) - 1 AS wkday, hour(created_at) AS hr,
         count(DISTINCT website_session_id) AS sessions
  FROM website_sessions
  WHERE created_at BETWEEN TIMESTAMP '2012-09-15 00:00:00' AND TIMESTAMP '2012-11-15 00:00:00'
  GROUP BY 1, 2, 3
), a AS (
  SELECT hr,
    sum(CASE WHEN wkday = 0 THEN sessions END) AS s0, count(CASE WHEN wkday = 0 THEN 1 END) AS n0,
    sum(CASE WHEN wkday = 1 THEN sessions END) AS s1, count(CASE WHEN wkday = 1 THEN 1 END) AS n1,
    sum(CASE WHEN wkday = 2 THEN sessions END) AS s2, count(CASE WHEN wkday = 2 THEN 1 END) AS n2,
    sum(CASE WHEN wkday = 3 THEN sessions END) AS s3, count(CASE WHEN wkday = 3 THEN 1 END) AS n3,
    sum(CASE WHEN wkday = 4 THEN sessions END) AS s4, count(CASE WHEN wkday = 4 THEN 1 END) AS n4,
    sum(CASE WHEN wkday = 5 THEN sessions END) AS s5, count(CASE WHEN wkday = 5 THEN 1 END) AS n5,
    sum(CASE WHEN wkday = 6 THEN sessions END) AS s6, count(CASE WHEN wkday = 6 THEN 1 END) AS n6
  FROM d GROUP BY hr
)
SELECT CAST(hr AS INTEGER) AS hr,
  CASE WHEN n0 = 0 THEN NULL ELSE CAST((20 * CAST(s0 AS HUGEINT) + n0) // (2 * n0) AS DOUBLE) / 10 END AS avg_mon_sessions,
  CASE WHEN n1 = 0 THEN NULL ELSE CAST((20 * CAST(s1 AS HUGEINT) + n1) // (2 * n1) AS DOUBLE) / 10 END AS avg_tue_sessions,
  CASE WHEN n2 = 0 THEN NULL ELSE CAST((20 * CAST(s2 AS HUGEINT) + n2) // (2 * n2) AS DOUBLE) / 10 END AS avg_wed_sessions,
  CASE WHEN n3 = 0 THEN NULL ELSE CAST((20 * CAST(s3 AS HUGEINT) + n3) // (2 * n3) AS DOUBLE) / 10 END AS avg_thu_sessions,
  CASE WHEN n4 = 0 THEN NULL ELSE CAST((20 * CAST(s4 AS HUGEINT) + n4) // (2 * n4) AS DOUBLE) / 10 END AS avg_fri_sessions,
  CASE WHEN n5 = 0 THEN NULL ELSE CAST((20 * CAST(s5 AS HUGEINT) + n5) // (2 * n5) AS DOUBLE) / 10 END AS avg_sat_sessions,
  CASE WHEN n6 = 0 THEN NULL ELSE CAST((20 * CAST(s6 AS HUGEINT) + n6) // (2 * n6) AS DOUBLE) / 10 END AS avg_sun_sessions
FROM a
ORDER BY hr
