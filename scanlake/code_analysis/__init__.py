"""Analytics on static-analysis results: rule usage, taint flows and finding hotspots."""
