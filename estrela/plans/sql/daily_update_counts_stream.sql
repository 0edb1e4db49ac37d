-- Distinct updates and distinct source row ids per UTC day of arrival.
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT update_id) AS updates,
       count(DISTINCT _id) AS source_ids
FROM award_updates GROUP BY 1
