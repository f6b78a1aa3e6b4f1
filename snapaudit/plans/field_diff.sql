-- Differing cells of paired lines, and every cell of unpaired lines, in the considered disclosures.
WITH {pair_changes},
{cell_diff}
SELECT * FROM both_sides UNION SELECT * FROM lonely
