"""letterflow: Spark jobs that prepare auto-insurance claim correspondence.

The package turns raw claim, vehicle, coverage-line and letter-request extracts
into letter datasets (acknowledgment and denial), renders and exports letters,
keeps target tables fresh behind an empty-extract guard, and reports on data
quality.  Everything is expressed with DataFrame operations so that Catalyst
plans the scans, shuffles and joins and the jobs scale out with the cluster.

Layout:

* ``sources``   - reading tables with declared schemas, JDBC and parameterised reads
* ``functions`` - column expressions: null-as-empty text, vehicle labels, wording
* ``operators`` - reusable DataFrame operators: conditional pivot, null-spreading
                  joins, rule-based validation, template filling, components
* ``plans``     - the jobs themselves, each a function of DataFrames or paths
* ``streaming`` - Structured Streaming forms of the request and claim jobs
* ``jobs``      - one ``(spark, tables_dir)`` function per job; ``python -m
                  letterflow`` runs them from the command line
"""

__version__ = "0.1.0"
