-- uses: earliest_years
SELECT *, (SELECT count(*) FROM earliest_years WHERE born <= died AND born <= end_year AND died >= start_year)
              AS people_alive
FROM (
    SELECT subject, started AS start_year, if(ended > started, ended, started) AS end_year
    FROM earliest_years WHERE started IS NOT NULL
)
