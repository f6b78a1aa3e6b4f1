-- Per accepted pair: disclosures added, removed and shared, shared ones that differ, affected wells, records.
WITH RECURSIVE {archive_gate},
{accepted_pairs},
records AS (SELECT new_date AS pair, count(*) AS n FROM (SELECT * FROM removed UNION ALL SELECT * FROM wells)
            GROUP BY new_date),
per_pair AS (SELECT pair, count(*) FILTER (WHERE has_new AND NOT has_old) AS n_added,
                    count(*) FILTER (WHERE has_old AND NOT has_new) AS n_removed,
                    count(*) FILTER (WHERE has_old AND has_new) AS n_shared,
                    count(*) FILTER (WHERE has_old AND has_new AND differs) AS n_differing
             FROM stats GROUP BY pair),
hit AS (SELECT pair, count(*) AS n FROM affected GROUP BY pair)
SELECT p.old_date, p.new_date, coalesce(x.n_added, 0) AS n_added, coalesce(x.n_removed, 0) AS n_removed,
       coalesce(x.n_shared, 0) AS n_shared, coalesce(x.n_differing, 0) AS n_differing,
       coalesce(h.n, 0) AS n_affected_wells, coalesce(r.n, 0) AS n_change_records
FROM pairs p LEFT JOIN per_pair x USING (pair) LEFT JOIN hit h USING (pair) LEFT JOIN records r USING (pair)
