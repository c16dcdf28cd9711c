-- uses: triples, patches
WITH judged AS (
    SELECT *, op <> coalesce(lag(op) OVER (PARTITION BY s, p, o ORDER BY changed_at, patch_id), initial, 'delete')
                  AS changes
    FROM patches LEFT JOIN (SELECT DISTINCT s, p, o, 'add' AS initial FROM triples) USING (s, p, o) WHERE usable
), followed AS (
    SELECT *, lead(true) OVER (PARTITION BY s, p, o, changes ORDER BY changed_at, patch_id) AS has_next FROM judged
)
SELECT editor, count(*) AS patches, count(*) FILTER (changes) AS effective,
       count(*) FILTER (changes AND has_next) AS undone
FROM followed GROUP BY editor
