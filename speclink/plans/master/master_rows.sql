-- uses: master_sides
SELECT * EXCLUDE (request, lab) FROM master_sides
