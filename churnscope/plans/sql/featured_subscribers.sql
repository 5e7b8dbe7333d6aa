-- uses: featured
SELECT * EXCLUDE (y) FROM featured
