"""Data sources: the paginated API, its landed responses, the hierarchy file and table folders."""
