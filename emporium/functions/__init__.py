"""functions of the emporium library."""
