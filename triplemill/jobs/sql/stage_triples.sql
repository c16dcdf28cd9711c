-- uses: filtered
SELECT pos, s, p, o FROM filtered
