-- uses: link_edge_export
WITH edges AS (
    SELECT unnest([edge_type, 'all']) AS edge_type, src_entity_id AS src, dst_entity_id AS dst FROM link_edge_export
), degrees AS (
    SELECT *, count(*) OVER (PARTITION BY edge_type, src) AS out_degree,
           count(*) OVER (PARTITION BY edge_type, dst) AS in_degree
    FROM edges
)
SELECT edge_type, count(*) AS n_edges, count(DISTINCT src) AS n_sources, count(DISTINCT dst) AS n_destinations,
       max(out_degree) AS max_out_degree, max(in_degree) AS max_in_degree
FROM degrees GROUP BY edge_type
