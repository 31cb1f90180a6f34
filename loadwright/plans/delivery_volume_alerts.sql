-- each day against the same weekday of the eight weeks before
WITH counts AS (
    SELECT lower(trim(source)) AS vendor, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n
    FROM dispense_feed WHERE source IS NOT NULL GROUP BY 1, 2
), days AS (
    SELECT vendor, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM counts GROUP BY 1
), filled AS (
    SELECT d.vendor, d.day, coalesce(c.n, 0) AS n FROM days d LEFT JOIN counts c USING (vendor, day)
), expected AS (
    SELECT a.vendor, a.day, median(b.n) AS expected
    FROM filled a JOIN filled b ON a.vendor = b.vendor AND a.day - b.day IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY 1, 2 HAVING count(*) >= 4
), apart AS (
    SELECT e.vendor, e.day, e.expected, median(abs(b.n - e.expected)) AS deviation
    FROM expected e JOIN filled b ON e.vendor = b.vendor AND e.day - b.day IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY 1, 2, 3
)
SELECT f.vendor, f.day AS received_day, f.n AS rows, expected AS expected_rows, deviation,
       coalesce(abs(f.n - expected) > expected / 2 AND abs(f.n - expected) > 5 * deviation, false) AS unusual
FROM filled f LEFT JOIN apart USING (vendor, day)
