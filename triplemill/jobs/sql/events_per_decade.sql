-- uses: parsed_events
SELECT *, if(decade IS NULL, NULL, sum(event_count) OVER (PARTITION BY predicate ORDER BY decade NULLS LAST))::BIGINT
              AS running_total
FROM (
    SELECT predicate, (floor(year / 10) * 10)::INT AS decade, count(*) AS event_count,
           count(*) FILTER (valid AND month IS NULL) AS year_only,
           count(*) FILTER (month IS NOT NULL AND day IS NULL) AS month_only, count(DISTINCT subject) AS subjects
    FROM parsed_events GROUP BY ALL
)
