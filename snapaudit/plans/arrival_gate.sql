-- Gate status, previous accepted date and archive flag (not rejected, on a Saturday) per date.
WITH RECURSIVE {archive_gate}
SELECT snapshot_date, status, previous, status <> 'rejected' AND dayofweek(snapshot_date) = 6 AS archived
FROM gate
