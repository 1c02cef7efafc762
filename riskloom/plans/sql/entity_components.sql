-- uses: scoped_components
SELECT * EXCLUDE (scope) FROM scoped_components WHERE scope = 'all'
