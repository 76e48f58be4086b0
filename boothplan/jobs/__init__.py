"""Jobs that maintain the stored tables: the full build, the monthly cycle and benchmark period edits."""
