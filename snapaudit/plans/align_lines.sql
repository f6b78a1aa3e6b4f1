-- Old and new lines of shared disclosures paired by line key, with how many pairings of copies each stands for.
WITH {pair_changes},
{line_pairs}
SELECT * FROM line_pairs
