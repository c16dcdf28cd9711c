WITH covered AS (
    SELECT request_id, date
    FROM date_lookups JOIN event_facts
        ON date >= coalesce(date_from, '') AND (date_to IS NULL OR date < date_to)
        AND (named_only IS NOT TRUE OR subject_name IS NOT NULL)
)
SELECT request_id, count(date) AS event_count, min(date) AS first_date, max(date) AS last_date
FROM date_lookups LEFT JOIN covered USING (request_id) GROUP BY request_id
