-- What the statements in the subfolders share. A quotient is rounded as a number of hundredths: both operands are
-- then whole numbers, so an exact half stays an exact half.
WITH RECURSIVE
guests AS (
    SELECT *,
           coalesce(trim(first_name, E' \t\r\n') || ' ' || trim(last_name, E' \t\r\n'), 'Unknown') AS guest_full_name
    FROM guest_master
    WHERE guest_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY guest_id ORDER BY registration_date DESC NULLS LAST, record_no DESC) = 1
),
rooms AS (
    SELECT * REPLACE (coalesce(room_type, 'Unknown') AS room_type)
    FROM room_master
    WHERE room_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY room_id ORDER BY last_cleaned_date DESC NULLS LAST, record_no DESC) = 1
),
-- Every raw row of the full and the nightly exports, with its guest, its room and its length when it is loaded.
described_rows AS (
    SELECT s.*,
           coalesce(g.guest_full_name, 'Unknown') AS guest_full_name, g.gender, g.email, g.city, g.country,
           coalesce(r.room_type, 'Unknown') AS room_type, coalesce(r.bed_type, 'Unknown') AS bed_type,
           r.floor_number, coalesce(r.amenities, '') AS amenities,
           date_diff('second', date_trunc('second', checkin_datetime),
                     date_trunc('second', coalesce(checkout_datetime, run_time))) AS seconds,
           (round(seconds / 36) / 100)::DECIMAL(10, 2) AS stay_duration_hours,
           (round(seconds / 864) / 100)::DECIMAL(10, 2) AS stay_duration_days,
           checkin_datetime::DATE AS checkin_date,
           checkout_datetime::DATE AS checkout_date,
           date_trunc('month', checkin_datetime)::DATE AS month_start,
           coalesce(status IN ('CheckedIn', 'CheckedOut'), false) AS took_place,
           g.guest_id IS NULL AS missing_guest,
           r.room_id IS NULL AS missing_room,
           coalesce(s.stay_id IS NOT NULL AND NOT missing_guest AND NOT missing_room
                    AND checkin_datetime IS NOT NULL AND total_amount >= 0, false) AS is_clean
    FROM (
        SELECT *, TIMESTAMP '2026-05-28 12:00:00' AS run_time FROM stay_records
        UNION ALL BY NAME
        SELECT *, TIMESTAMP '2026-06-03 00:00:00' AS run_time FROM stay_updates
    ) s
    LEFT JOIN guests g ON g.guest_id = s.guest_id
    LEFT JOIN rooms r ON r.room_id = s.room_id
),
full_rows AS (SELECT * FROM described_rows WHERE export_date IS NULL),
nightly_rows AS (SELECT * FROM described_rows WHERE export_date IS NOT NULL),
stays AS (
    SELECT * FROM full_rows
    WHERE stay_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stay_id ORDER BY last_updated DESC NULLS LAST, record_no DESC) = 1
),
clean_stays AS (
    SELECT * FROM full_rows
    WHERE is_clean
    QUALIFY row_number() OVER (PARTITION BY stay_id ORDER BY last_updated DESC NULLS LAST, record_no DESC) = 1
),
updates AS (
    SELECT * FROM nightly_rows
    WHERE stay_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stay_id ORDER BY last_updated DESC NULLS LAST, record_no DESC) = 1
),
extracted_updates AS (
    SELECT * FROM nightly_rows
    WHERE is_clean AND last_updated > DATE '2026-05-28'
    QUALIFY row_number() OVER (PARTITION BY stay_id ORDER BY last_updated DESC NULLS LAST, record_no DESC) = 1
),
visits AS (SELECT * FROM stays WHERE took_place AND guest_id IS NOT NULL AND checkin_date IS NOT NULL),
business_days AS (
    SELECT unnest(generate_series(DATE '2025-06-01', DATE '2026-05-31', INTERVAL 1 DAY))::DATE AS day
),
days_in_house AS (
    SELECT day, stays.*
    FROM stays JOIN business_days ON day BETWEEN checkin_date AND coalesce(checkout_date, DATE '9999-12-31')
    WHERE took_place
),
shared_contacts AS (
    SELECT guest_id, contact
    FROM guests, unnest([
        ['email', translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')],
        ['phone', regexp_replace(phone_number, '[^0-9]', '', 'g')],
        ['document', id_proof_type, id_proof_number]
    ]) AS held(contact)
    WHERE list_bool_and([coalesce(part, '') <> '' FOR part IN contact])
    QUALIFY count(*) OVER (PARTITION BY contact) BETWEEN 2 AND 10
),
reachable_guests(guest_id, reached) AS (
    SELECT guest_id, guest_id FROM guests
    UNION
    SELECT known.guest_id, b.guest_id
    FROM reachable_guests known
    JOIN shared_contacts a ON a.guest_id = known.reached
    JOIN shared_contacts b ON b.contact = a.contact
),
persons AS (
    SELECT guest_id, min(reached) AS person_id, count(*) AS group_size FROM reachable_guests GROUP BY guest_id
),
csv_standards(table_name, standard) AS (
    VALUES
        ('guest_csv', ['GuestID', 'FirstName', 'LastName', 'Gender', 'DateOfBirth', 'Email', 'PhoneNumber',
                       'AddressLine1', 'AddressLine2', 'City', 'State', 'Country', 'IDProofType', 'IDProofNumber',
                       'RegistrationDate']),
        ('room_csv', ['RoomID', 'RoomType', 'FloorNumber', 'BedType', 'BaseRate', 'RoomStatus', 'MaxOccupancy',
                      'Amenities', 'LastCleanedDate']),
        ('stay_csv', ['StayID', 'GuestID', 'RoomID', 'CheckinDateTime', 'CheckoutDateTime', 'BookingSource',
                      'NumberOfGuests', 'RoomRate', 'ExtraCharges', 'DiscountAmount', 'TotalAmount', 'PaymentMode',
                      'Status', 'LastUpdated'])
),
-- The unquoted fields of every CSV line; null for a malformed one.
csv_lines AS (
    SELECT table_name, file_id, line_no,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') THEN [
               CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
           ] END AS fields
    FROM (
        SELECT 'guest_csv' AS table_name, * FROM guest_csv
        UNION ALL SELECT 'room_csv', * FROM room_csv
        UNION ALL SELECT 'stay_csv', * FROM stay_csv
    )
),
csv_headers AS (
    SELECT table_name, file_id, standard, [trim(field, ' ') FOR field IN fields] AS header
    FROM csv_lines JOIN csv_standards USING (table_name)
    WHERE line_no = 1 AND list_has_all(header, standard)
),
-- One row per accepted line, standard column and way of binding. The value is the typed cell, as text.
csv_cells AS (
    SELECT table_name, binding, file_id, line_no, column_name,
           fields[list_position(header, column_name)] AS cell,
           cell IN ('NULL', 'null', '') AS is_null_marker,
           regexp_replace(trim(cell, ' '), '^(\d\d)/(\d\d)/(\d{4})', '\3-\1-\2') AS plain,
           CASE
               WHEN is_null_marker THEN NULL
               WHEN column_name IN ('StayID', 'GuestID', 'RoomID')
                   THEN try_cast(regexp_extract(plain, '^[+-]?\d+$') AS BIGINT)::VARCHAR
               WHEN column_name IN ('FloorNumber', 'MaxOccupancy', 'NumberOfGuests')
                   THEN try_cast(regexp_extract(plain, '^[+-]?\d+$') AS INTEGER)::VARCHAR
               WHEN column_name IN ('BaseRate', 'RoomRate', 'ExtraCharges', 'DiscountAmount', 'TotalAmount')
                   THEN try_cast(round(try_cast(
                       regexp_extract(regexp_extract(plain, '^[+-]?\d+(\.\d+)?$'), '^[^.]*(\.\d{1,3})?')
                       AS DECIMAL(38, 3)
                   ), 2) AS DECIMAL(10, 2))::VARCHAR
               WHEN column_name IN ('DateOfBirth', 'RegistrationDate', 'LastCleanedDate', 'LastUpdated')
                   THEN try_cast(regexp_extract(if(plain ^@ '0000', '', plain), '^\d{4}-\d\d-\d\d$') AS DATE)::VARCHAR
               WHEN column_name IN ('CheckinDateTime', 'CheckoutDateTime')
                   THEN try_cast(regexp_extract(
                       if(plain ^@ '0000', '', plain),
                       '^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?$'
                   ) AS TIMESTAMP)::VARCHAR
               WHEN column_name = 'PhoneNumber' THEN trim(cell, E' \t\r\n')
               ELSE cell
           END AS value
    FROM csv_lines
    JOIN (
        SELECT table_name, file_id, 'name' AS binding, standard, header FROM csv_headers
        UNION ALL
        SELECT DISTINCT table_name, file_id, 'position', standard, standard
        FROM csv_lines JOIN csv_standards USING (table_name)
    ) USING (table_name, file_id),
    unnest(standard) AS named(column_name)
    WHERE line_no <> 1 AND len(fields) = len(header)
)
