WITH split AS (
    SELECT *, regexp_extract(
        date, '(?s)^(-?[0-9]{4})(?:-([0-9]{2})(?:-([0-9]{2})(?:T.*)?)?)?$', ['y', 'm', 'd']
    ) AS parts
    FROM event_facts
), numbers AS (
    SELECT *, try_cast(parts.y AS INT) AS y, try_cast(parts.m AS INT) AS m, try_cast(parts.d AS INT) AS d FROM split
), checked AS (
    SELECT *, try(make_date(y, coalesce(m, 1), coalesce(d, 1))) IS NOT NULL AS valid FROM numbers
)
SELECT date, subject, predicate, valid,
       if(valid, y, NULL) AS year, if(valid, m, NULL) AS month, if(valid, d, NULL) AS day
FROM checked
