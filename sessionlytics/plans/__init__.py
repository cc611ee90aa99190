"""Jobs over a folder of stored tables, with the standard parameters as
defaults: batch reports, export-line jobs, and live jobs."""
