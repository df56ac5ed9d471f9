-- uses: attributes
SELECT * FROM attributes
