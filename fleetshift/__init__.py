"""fleetshift: Spark jobs for operating a multi-tenant database fleet.

The package moves tenants between regions, sanitises staging copies, rewrites
tables to new schemas with dry runs and a ledger, and turns replica probes and
logs into alerts and failover decisions.  Every job is a DataFrame plan over
tables (or streams); nothing is collected to the driver but catalog-sized
metadata.

Layout:

- ``sources``   reading tables, bundles, SQL dumps, JDBC copies, versioned stores
- ``functions`` column expressions and reusable plan fragments (scans, joins)
- ``operators`` DataFrame -> DataFrame operators, one module per family
- ``plans``     jobs over a folder of tables, ``job(spark, root, **params)``
- ``streaming`` Structured Streaming forms of the fleet-health jobs
"""

__version__ = "0.1.0"
