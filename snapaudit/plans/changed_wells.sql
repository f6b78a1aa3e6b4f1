-- One record per affected well: its representative tuple and the fields changed across its shared disclosures.
WITH {pair_changes}
SELECT * FROM wells
