"""Jobs and reports over a folder of tables."""
