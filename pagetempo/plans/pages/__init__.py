"""Reports on individual pages, site sections and navigation paths."""
