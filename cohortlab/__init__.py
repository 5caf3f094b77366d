"""cohortlab: group / member / period analytics on Spark.

Turns group-level and member-level listings (teams and their players, per
season) into one model-ready feature row per group and period, profiles and
scales that table, and trains, cross-validates and compares classifiers that
predict a binary group outcome.  Every step is a lazy Spark DataFrame plan;
nothing is collected to the driver except results whose size is bounded by
the number of columns or models.

Packages:

* ``cohortlab.sources``    -- listing readers, CSV / JDBC / catalog-table sinks, upserts
* ``cohortlab.functions``  -- column helpers and threshold rules
* ``cohortlab.operators``  -- reusable DataFrame -> DataFrame operators
* ``cohortlab.plans``      -- the season feature build, profiling, evaluation and training jobs
* ``cohortlab.streaming``  -- incremental upsert of re-fetched listing rows
"""

__version__ = "0.1.0"
