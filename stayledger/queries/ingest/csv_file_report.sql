SELECT table_name, file_id,
       CASE WHEN header IS NULL THEN 'rejected' WHEN header = standard THEN 'standard' ELSE 'variant' END
           AS header_state,
       count(*) FILTER (line_no <> 1) AS data_lines,
       count(*) FILTER (line_no <> 1 AND len(fields) = len(header)) AS accepted_lines,
       data_lines - accepted_lines AS rejected_lines
FROM csv_lines LEFT JOIN csv_headers USING (table_name, file_id)
GROUP BY table_name, file_id, header_state
