-- uses: earliest_years
SELECT *, (median(age) FILTER (plausible) OVER (PARTITION BY floor(birth_year / 10)))::DOUBLE AS cohort_median
FROM (
    SELECT subject, born AS birth_year, died AS death_year, died - born AS age, age BETWEEN 0 AND 120 AS plausible
    FROM earliest_years WHERE born IS NOT NULL AND died IS NOT NULL
)
