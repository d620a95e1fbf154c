"""Writers for CSV, ORC and text output, and dataset copies."""
