-- uses: links
SELECT id, count(*) AS mentions FROM (SELECT unnest([subject, object]) AS id FROM links)
GROUP BY id HAVING 1000 * count(*) >= (SELECT 2 * count(*) FROM links)
