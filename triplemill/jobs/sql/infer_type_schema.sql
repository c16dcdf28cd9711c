-- uses: links, filtered
WITH types AS (
    SELECT DISTINCT subject AS id, object AS type FROM links
    WHERE predicate = 'type.object.type' AND object <> 'common.topic'
), stated AS (
    SELECT DISTINCT s, p, o, subject, predicate, kind, if(kind = 'entity', object, NULL) AS target
    FROM filtered WHERE local_subject
), properties AS (
    SELECT a.type AS subject_type, predicate, kind AS object_kind, b.type AS object_type,
           count(*) AS statements, count(DISTINCT subject) AS subjects
    FROM stated LEFT JOIN types a ON a.id = subject LEFT JOIN types b ON b.id = target
    GROUP BY ALL
)
SELECT properties.*, subjects / members AS coverage
FROM properties LEFT JOIN (SELECT type, count(*) AS members FROM types GROUP BY type) ON type = subject_type
