-- One row per update; repeated deliveries are identical rows.
SELECT DISTINCT * FROM award_updates
