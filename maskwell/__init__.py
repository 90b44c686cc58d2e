"""maskwell: find, score and mask personal and health identifiers in Spark tables.

The package is a set of plain functions over Spark ``DataFrame`` and ``Column``
objects.  Detection yields a column profile (a small DataFrame, one row per
column), the profile resolves to a per-column policy, and the policy compiles
to a single projection that runs without a shuffle.

Sub-packages:

* ``functions`` - rule catalogs and ``Column -> Column`` building blocks.
* ``sources``   - readers for the raw tables and for uploaded CSV bodies, CSV sinks.
* ``operators`` - detection, scoring, policies, integrity checks, masked views,
  reports, exposure checks and synthetic data, each a DataFrame transformation.
* ``plans``     - end-to-end jobs that read tables from a folder, write their
  outputs and return a result DataFrame.
* ``streaming`` - Structured Streaming versions of the masking and monitoring jobs.
"""

__version__ = "0.1.0"
