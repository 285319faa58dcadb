"""Post-run reports: the printed summary, the analysis and the dashboard."""
