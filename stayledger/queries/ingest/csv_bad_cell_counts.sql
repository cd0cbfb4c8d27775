SELECT table_name, column_name,
       count(cell) AS cells,
       count(*) FILTER (is_null_marker) AS null_markers,
       count(*) FILTER (NOT is_null_marker AND value IS NULL) AS bad_cells
FROM (SELECT table_name, unnest(standard) AS column_name FROM csv_standards)
LEFT JOIN (SELECT * FROM csv_cells WHERE binding = 'name') USING (table_name, column_name)
GROUP BY ALL
