"""DataFrame operators: tenants, masking, schema change, fleet health and reports."""
