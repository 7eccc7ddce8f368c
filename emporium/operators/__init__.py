"""operators of the emporium library."""
