-- uses: read_quality_reports
WITH observed AS (
    SELECT client_id, check_name, run_id, finished_at, NOT bool_and(passed) AS failed
    FROM read_quality_reports JOIN run_reports USING (run_id, client_id)
    WHERE check_name IS NOT NULL GROUP BY ALL
), sequenced AS (
    SELECT *, failed <> lag(failed) OVER runs AS flipped, row_number() OVER runs AS place
    FROM observed WINDOW runs AS (PARTITION BY client_id, check_name ORDER BY finished_at, run_id)
), measured AS (
    SELECT *, place - coalesce(
        max(place) FILTER (NOT failed) OVER (PARTITION BY client_id, check_name ORDER BY place), 0
    ) AS failing_for
    FROM sequenced
)
SELECT client_id, check_name, count(*) AS runs, count(*) FILTER (failed) AS failures,
    count(*) FILTER (flipped) AS flips, max(failing_for) AS longest_failing,
    max(finished_at) FILTER (failed) AS last_failed_at, arg_max(failed, place) AS is_failing
FROM measured GROUP BY ALL
