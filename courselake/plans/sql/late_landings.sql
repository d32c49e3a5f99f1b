SELECT DISTINCT response_id, term, subject_code, course_id, fetched_at, landed_at,
       CAST(epoch_us(landed_at) - epoch_us(fetched_at) AS DOUBLE) / 3600000000 AS delay_hours
FROM package_responses
WHERE epoch_us(landed_at) - epoch_us(fetched_at) > 24 * 3600000000
