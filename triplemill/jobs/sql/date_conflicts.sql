-- uses: parsed_events
WITH bounds AS (
    SELECT DISTINCT subject, period, side, list_filter([year, month, day], lambda part: part IS NOT NULL) AS parts
    FROM parsed_events JOIN (VALUES
        ('people.person.date_of_birth', 'life', 'starts'), ('people.deceased_person.date_of_death', 'life', 'ends'),
        ('time.event.start_date', 'event', 'starts'), ('time.event.end_date', 'event', 'ends')
    ) roles(predicate, period, side) USING (predicate)
    WHERE valid
), compared AS (
    SELECT subject, period, a.side, b.side AS other_side, a.parts[:len(b.parts)] < b.parts[:len(a.parts)] AS earlier
    FROM bounds a JOIN bounds b USING (subject, period)
)
SELECT subject, period, side || '_disagree' AS problem FROM compared WHERE side = other_side AND earlier
UNION
SELECT subject, period, 'ends_before_start' FROM compared WHERE side = 'ends' AND other_side = 'starts'
GROUP BY subject, period HAVING bool_and(earlier)
