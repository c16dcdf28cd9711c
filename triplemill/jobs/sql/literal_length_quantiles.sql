-- uses: statements
SELECT predicate, len(lengths) AS literals,
       lengths[(50 * len(lengths) + 99) // 100] AS p50,
       lengths[(90 * len(lengths) + 99) // 100] AS p90,
       lengths[(99 * len(lengths) + 99) // 100] AS p99,
       lengths[-1] AS max_length
FROM (
    SELECT predicate, list_sort(list(length(raw)::INT)) AS lengths FROM statements WHERE kind = 'literal' GROUP BY ALL
)
