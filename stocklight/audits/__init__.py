"""Data quality checks for data that the loads and models would otherwise silently drop, duplicate or round."""
