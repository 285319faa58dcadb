"""Risk analysis: vulnerability blast radius, attack techniques and remediation priority."""
