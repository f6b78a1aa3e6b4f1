"""Jobs: operators bound to the stored tables, one function per question asked of the archive."""
