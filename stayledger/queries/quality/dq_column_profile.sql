WITH gathered AS (
    SELECT 'guest_master' AS table_name,
           {'texts': list(COLUMNS(*)::VARCHAR), 'low': min(COLUMNS(*))::VARCHAR, 'high': max(COLUMNS(*))::VARCHAR,
            'kind': typeof(min(COLUMNS(*)))}
    FROM guest_master
    UNION ALL BY NAME
    SELECT 'room_master' AS table_name,
           {'texts': list(COLUMNS(*)::VARCHAR), 'low': min(COLUMNS(*))::VARCHAR, 'high': max(COLUMNS(*))::VARCHAR,
            'kind': typeof(min(COLUMNS(*)))}
    FROM room_master
    UNION ALL BY NAME
    SELECT 'stay_records' AS table_name,
           {'texts': list(COLUMNS(*)::VARCHAR), 'low': min(COLUMNS(*))::VARCHAR, 'high': max(COLUMNS(*))::VARCHAR,
            'kind': typeof(min(COLUMNS(*)))}
    FROM stay_records
),
described AS (
    SELECT table_name, column_name, content, coalesce(content.texts, []) AS texts
    FROM (UNPIVOT gathered ON COLUMNS(* EXCLUDE (table_name, record_no)) INTO NAME column_name VALUE content)
)
SELECT table_name, column_name,
       len(texts) AS row_count,
       len([1 FOR cell IN texts IF cell IS NULL]) AS null_values,
       len([1 FOR cell IN texts IF trim(cell, E' \t\r\n') = '']) AS blank_values,
       len([1 FOR cell IN texts IF trim(cell, E' \t\r\n') <> cell]) AS padded_values,
       if(content.kind = 'VARCHAR', NULL, content.low) AS lowest,
       if(content.kind = 'VARCHAR', NULL, content.high) AS highest
FROM described
