-- uses: scoped_graph_features
SELECT * EXCLUDE (scope) FROM scoped_graph_features WHERE scope = 'all'
