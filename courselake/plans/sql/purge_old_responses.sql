SELECT CAST(count(*) FILTER (WHERE fetched_at < TIMESTAMP '2026-04-15 00:00:00' - INTERVAL 30 DAY) AS BIGINT) AS deleted,
       CAST(count(*) FILTER (WHERE fetched_at IS NULL
                                OR fetched_at >= TIMESTAMP '2026-04-15 00:00:00' - INTERVAL 30 DAY) AS BIGINT) AS kept
FROM package_responses
