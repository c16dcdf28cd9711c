-- uses: patched_triples
SELECT s, p, o, dump_pos AS pos, patch_id FROM patched_triples
