-- Change records of every accepted snapshot against the accepted one before it, labelled by the newer date.
WITH RECURSIVE {archive_gate},
{accepted_pairs}
SELECT * FROM removed
UNION ALL
SELECT * FROM wells
