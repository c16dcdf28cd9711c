-- uses: facts
SELECT file,
       floor(1000 * count(subject_name) / nullif(count(predicate), 0) + 0.5) / 10 AS pct_subject_named,
       floor(1000 * count(object_name) / nullif(count(predicate), 0) + 0.5) / 10 AS pct_object_named
FROM (VALUES ('people'), ('locations')) files(file) LEFT JOIN facts USING (file) GROUP BY file
