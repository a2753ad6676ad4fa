"""Storage layer for job output. Files are never deleted or overwritten: new data is written alongside the old,
and a single metadata commit switches readers to it."""
