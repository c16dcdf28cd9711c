-- uses: statements
SELECT pos, kind AS object_kind, coalesce(raw, object) AS object, entity AS object_id, lang FROM statements
