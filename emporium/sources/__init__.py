"""sources of the emporium library."""
