"""Approximate queries based on sketches and sampling, for when exact results are too expensive."""
