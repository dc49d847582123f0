"""Reports on heroes, teammates and opponents."""
