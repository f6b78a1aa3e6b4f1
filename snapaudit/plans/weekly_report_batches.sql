-- Uploads and records per weekly report; unreported uploads form their own row.
SELECT weekly_report, count(*) AS n_uploads, sum(num_records) AS n_records,
       min(date_added) AS first_added, max(date_added) AS last_added
FROM upload_dates GROUP BY weekly_report
