"""Generic, skew-resistant DataFrame operators. None sends all rows of a hot key or group to a single task."""
