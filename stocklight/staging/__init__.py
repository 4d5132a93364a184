"""Build tables from landed pages: full loads, detail datasets for analysts, and incremental merges."""
