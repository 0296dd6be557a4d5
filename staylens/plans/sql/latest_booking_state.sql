-- One current state per booking: the version of the newest file.
WITH v AS (SELECT DISTINCT b.*, f.mtime AS file_mtime FROM bookings b LEFT JOIN source_files f ON b.source_db = f.db_file),
r AS (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY file_mtime DESC NULLS LAST, source_db DESC NULLS LAST,
        reservation_status DESC NULLS LAST, is_canceled DESC NULLS LAST, client_email DESC NULLS LAST) AS k,
      count(*) OVER (PARTITION BY booking_id) AS versions FROM v)
SELECT booking_id, client_email, reservation_status, is_canceled, source_db, file_mtime,
       CAST(versions AS BIGINT) AS versions, versions > 1 AS superseded FROM r WHERE k = 1
