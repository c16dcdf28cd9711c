-- uses: patches
SELECT * FROM patches WHERE usable
QUALIFY row_number() OVER (PARTITION BY s, p, o ORDER BY changed_at DESC, patch_id DESC) = 1
