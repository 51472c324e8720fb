"""Analytics as DataFrame transformations, independent of the system clock and storage paths."""
