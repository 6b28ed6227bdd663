"""Reports on accident location, timing, conditions and duration."""
