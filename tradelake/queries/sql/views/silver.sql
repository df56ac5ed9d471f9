-- uses: valid
SELECT * FROM valid WHERE standing = 1
