"""Portfolio-wide analyses, implemented as DataFrame transformations."""
