"""Capture, flatten and validate software bills of materials (SBOMs)."""
