-- uses: triples, patches
WITH steps AS (
    SELECT s, p, o, op, changed_at, row_number() OVER (PARTITION BY s, p, o ORDER BY changed_at, patch_id) AS step
    FROM patches WHERE usable
    UNION ALL
    SELECT DISTINCT s, p, o, 'add', NULL, 0 FROM triples SEMI JOIN (SELECT * FROM patches WHERE usable) USING (s, p, o)
), adds AS (
    SELECT s, p, o, a.step, a.changed_at, min(d.step) AS closing_step, min(d.changed_at) AS closed_at
    FROM (SELECT * FROM steps WHERE op = 'add') a
    LEFT JOIN (SELECT s AS ds, p AS dp, o AS d_o, step, changed_at FROM steps WHERE op = 'delete') d
        ON (s, p, o) = (ds, dp, d_o) AND d.step > a.step
    GROUP BY ALL
)
SELECT s, p, o, row_number() OVER (PARTITION BY s, p, o ORDER BY min(step))::INT AS version,
       first(changed_at ORDER BY step) AS valid_from, closed_at AS valid_to
FROM adds GROUP BY s, p, o, closing_step, closed_at
