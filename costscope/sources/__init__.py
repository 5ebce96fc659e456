"""Input scans: declared schemas, schema checks and flattening."""
