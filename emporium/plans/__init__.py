"""plans of the emporium library."""
