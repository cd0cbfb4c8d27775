SELECT DISTINCT stay_records.* FROM stay_records SEMI JOIN stays USING (record_no)
